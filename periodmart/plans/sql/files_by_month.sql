first_lines AS (
    SELECT f.domain, f.file_name, string_split(r.period, '-') AS parts
    FROM ae_files f LEFT JOIN ae_raw_rows r ON r.file_id = f.file_id AND r.row_no = 1
),
dated AS (
    SELECT domain, file_name, parts,
           CASE WHEN len(parts) = 3 THEN TRY_CAST(trim(parts[3]) AS INTEGER) END AS year
    FROM first_lines
),
periods AS (
    SELECT domain, file_name, year,
           CASE WHEN year IS NOT NULL THEN upper(substr(parts[2], 1, 1)) || lower(substr(parts[2], 2)) END AS month
    FROM dated
)
SELECT domain, month, year, CAST(count(*) AS BIGINT) AS file_count, list_sort(list(file_name)) AS files
FROM periods GROUP BY domain, month, year
