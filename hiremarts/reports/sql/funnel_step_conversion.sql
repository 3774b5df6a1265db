WITH entries AS (
    SELECT app_id,
        list(state_change_date) FILTER (to_step = 702) AS qualifyings,
        list(state_change_date) FILTER (to_step = 707) AS offers,
        list(state_change_date) FILTER (to_step = 708) AS acceptances,
        list(state_change_date) FILTER (to_step = 709) AS joinings
    FROM application_state_history
    GROUP BY app_id
), qualified AS (
    SELECT *, list_min([entry FOR entry IN qualifyings IF entry >= created_date]) AS qualified_at
    FROM application JOIN opening USING (opening_id) LEFT JOIN entries USING (app_id)
    WHERE created_date IS NOT NULL
),
offered AS (SELECT *, list_min([entry FOR entry IN offers IF entry >= qualified_at]) AS offered_at FROM qualified),
accepted AS (SELECT *, list_min([entry FOR entry IN acceptances IF entry >= offered_at]) AS accepted_at FROM offered),
joined AS (SELECT *, list_min([entry FOR entry IN joinings IF entry >= accepted_at]) AS joined_at FROM accepted)
SELECT tenant, date_trunc('month', created_date)::DATE AS month_start, count(*) AS applications,
    count(qualified_at) AS qualified, count(offered_at) AS offered, count(accepted_at) AS accepted,
    count(joined_at) AS joined, count(joined_at) / count(*) AS join_rate
FROM joined
GROUP BY ALL
