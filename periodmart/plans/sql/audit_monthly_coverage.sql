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
),
domains AS (SELECT DISTINCT domain FROM ae_files),
cal AS (
    SELECT d.domain, CAST(y AS INTEGER) AS fiscal_year,
           CAST(make_date(CAST(y AS INTEGER), 4, 1) + to_months(CAST(m AS INTEGER) - 1) AS DATE) AS month_start
    FROM domains d, range(2016, 2027) t(y), range(1, 13) u(m)
),
cal_named AS (
    SELECT domain, fiscal_year, strftime(month_start, '%B') AS month, CAST(year(month_start) AS INTEGER) AS year
    FROM cal
)
SELECT c.domain, c.fiscal_year, c.month, c.year, CAST(count(p.file_name) AS BIGINT) AS file_count,
       coalesce(list_sort(list(p.file_name) FILTER (WHERE p.file_name IS NOT NULL)), []) AS files,
       CASE count(p.file_name) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicate' END AS status
FROM cal_named c
LEFT JOIN periods p ON p.domain = c.domain AND p.month = c.month AND p.year = c.year
GROUP BY c.domain, c.fiscal_year, c.month, c.year
