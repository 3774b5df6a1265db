SELECT row_no, start_value AS start_date FROM {{converted_fetches}}
