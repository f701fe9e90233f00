first_lines AS (
    SELECT f.domain, f.file_name, string_split(r.period, '-') AS parts
    FROM ae_files f LEFT JOIN ae_raw_rows r ON r.file_id = f.file_id AND r.row_no = 1
)
SELECT domain, file_name FROM first_lines
WHERE parts IS NULL OR len(parts) <> 3 OR TRY_CAST(trim(parts[3]) AS INTEGER) IS NULL
