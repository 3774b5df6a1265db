WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY opening_id) AS size
    FROM (SELECT DISTINCT opening_id, applicant_id FROM application)
    WHERE opening_id IS NOT NULL AND applicant_id IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.opening_id AS opening_a, b.opening_id AS opening_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b ON a.applicant_id = b.applicant_id AND a.opening_id < b.opening_id
GROUP BY a.opening_id, b.opening_id, a.size, b.size
HAVING 5 * shared >= a.size + b.size - shared
