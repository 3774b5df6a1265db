-- Each fetched row beside what its values convert to; null where they do not.
SELECT *,
    try_cast(trunc(bonus) AS BIGINT) AS bonus_value,
    CASE WHEN regexp_full_match(notice_days, ' *[+-]?[0-9]+ *')
        THEN try_cast(notice_days AS BIGINT) END AS notice_value,
    CASE lower(relocation) WHEN 'true' THEN true WHEN 'false' THEN false END AS relocation_value,
    CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND start_date NOT LIKE '0000%'
        THEN try_cast(start_date AS DATE) END AS start_value
FROM offer_extracts
