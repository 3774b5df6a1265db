WITH RECURSIVE applied AS (
    SELECT DISTINCT applicant_id, opening_id
    FROM application SEMI JOIN opening USING (opening_id)
    WHERE applicant_id IS NOT NULL
), links AS (
    SELECT DISTINCT here.opening_id AS here, there.opening_id AS there
    FROM applied here JOIN applied there USING (applicant_id)
), labels (opening_id, group_id) USING KEY (opening_id) AS (
    SELECT opening_id, opening_id FROM opening
    UNION ALL
    SELECT there, min(changed.group_id)
    FROM labels changed
    JOIN links ON here = changed.opening_id
    JOIN recurring.labels standing ON standing.opening_id = there AND standing.group_id > changed.group_id
    GROUP BY there
), sizes AS (
    SELECT group_id, count(DISTINCT opening_id) AS group_openings, count(DISTINCT applicant_id) AS group_applicants
    FROM labels LEFT JOIN applied USING (opening_id)
    GROUP BY group_id
)
SELECT * FROM labels JOIN sizes USING (group_id)
