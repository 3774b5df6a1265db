SELECT row_no, relocation_value AS relocation FROM {{converted_fetches}}
