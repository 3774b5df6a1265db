"""Order book mart: open orders with their customer and shipping status.

No other job uses its tables, so it serves as the reference example of a mart declared entirely in SQL.
"""

from hiremarts.marts.declaration import Mart
from hiremarts.operators.conform import Field

ORDER_BOOK = Mart(
    name="order_book",
    anchor="order_id",
    tables={
        "orders": (
            "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"
        ),
        "customer": "c_custkey long, c_name string",
        "lineitem": "l_orderkey long, l_returnflag string, l_shipdate timestamp_ntz",
    },
    keys="SELECT o_orderkey FROM orders WHERE o_orderstatus IN ('O', 'P')",
    extracts=(
        """
        SELECT o_orderkey AS order_id, c_name AS customer_name, o_totalprice AS total_price, o_orderdate AS ordered_on
        FROM orders JOIN customer ON c_custkey = o_custkey
        """,
        """
        SELECT l_orderkey AS order_id, count(*) AS line_count, max(l_shipdate) AS last_shipped_on,
            bool_or(l_returnflag = 'R') AS has_return
        FROM lineitem GROUP BY l_orderkey
        """,
    ),
    fields=(
        Field("order_id", "int", 0),
        Field("customer_name", "str", ""),
        Field("total_price", "float", 0.0),
        Field("ordered_on", "date"),
        Field("line_count", "int", 0),
        Field("last_shipped_on", "date"),
        Field("has_return", "boolean", False),
    ),
)
