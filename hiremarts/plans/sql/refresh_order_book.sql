WITH described AS (
    SELECT o_orderkey AS order_id, c_name, o_totalprice, o_orderdate FROM orders JOIN customer ON c_custkey = o_custkey
), shipped AS (
    SELECT l_orderkey AS order_id, count(*) AS lines, max(l_shipdate) AS shipped_at,
        count(*) FILTER (l_returnflag = 'R') AS returned
    FROM lineitem GROUP BY 1
)
SELECT order_id, coalesce(c_name, '') AS customer_name, coalesce(o_totalprice, 0) AS total_price,
    o_orderdate::DATE AS ordered_on, coalesce(lines, 0) AS line_count, shipped_at::DATE AS last_shipped_on,
    coalesce(returned, 0) > 0 AS has_return
FROM described FULL JOIN shipped USING (order_id)
WHERE order_id IN (SELECT o_orderkey FROM orders WHERE o_orderstatus IN ('O', 'P'))
