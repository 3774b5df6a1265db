SELECT row_no, coalesce(grade, '') AS grade, coalesce(annual_pay, 0) AS annual_pay, remarks, '' AS currency
FROM offer_extracts
