WITH reasons AS (
    SELECT from_step,
        translate(trim(rejection_reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS reason,
        count(*) AS rejections
    FROM {{rejected_apls_mart}}
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS reason_rank, rejections / sum(rejections) OVER step AS share,
    sum(rejections) OVER ranking / sum(rejections) OVER step AS running_share
FROM reasons
WINDOW step AS (PARTITION BY from_step), ranking AS (PARTITION BY from_step ORDER BY rejections DESC, reason)
