SELECT tenant, date_trunc('month', offer_released_date)::DATE AS month_start, count(*) AS offers,
    count(offer_acceptance_date) AS accepted,
    count(*) FILTER (offer_acceptance_date::DATE - offer_released_date::DATE BETWEEN 0 AND 7) AS accepted_7d,
    count(joined_date) AS joined,
    count(*) FILTER (joined_date::DATE - offer_released_date::DATE BETWEEN 0 AND 30) AS joined_30d,
    count(*) FILTER (joined_date::DATE - offer_released_date::DATE BETWEEN 0 AND 90) AS joined_90d,
    count(offer_acceptance_date) FILTER (joined_date IS NULL AND application.status_id = 14) AS backed_out,
    accepted / offers AS acceptance_rate
FROM application JOIN {{public_openings}} USING (opening_id)
WHERE offer_released_date IS NOT NULL
GROUP BY tenant, month_start
