SELECT domain, file_name, row_no, period FROM parsed WHERE period_date IS NULL
