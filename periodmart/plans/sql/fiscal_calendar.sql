domains AS (SELECT DISTINCT domain FROM ae_files),
years AS (SELECT CAST(y AS INTEGER) AS fiscal_year FROM range(2016, 2027) t(y)),
months AS (SELECT CAST(m AS INTEGER) AS month_no FROM range(1, 13) t(m)),
cal AS (
    SELECT d.domain, y.fiscal_year, m.month_no,
           CAST(make_date(y.fiscal_year, 4, 1) + to_months(m.month_no - 1) AS DATE) AS month_start
    FROM domains d, years y, months m
)
SELECT domain, fiscal_year,
       CAST(fiscal_year AS VARCHAR) || '-' || lpad(CAST((fiscal_year + 1) % 100 AS VARCHAR), 2, '0') AS label,
       month_no, strftime(month_start, '%B') AS month, CAST(year(month_start) AS INTEGER) AS year, month_start
FROM cal
