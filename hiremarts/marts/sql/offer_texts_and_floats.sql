SELECT row_no, grade, annual_pay, remarks FROM offer_extracts
