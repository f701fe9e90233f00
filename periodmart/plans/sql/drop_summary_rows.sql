SELECT domain, file_name, row_no FROM kept
