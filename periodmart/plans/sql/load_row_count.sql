per_file AS (
    SELECT domain, file_name, count(*) AS rows FROM loaded GROUP BY ALL
)
SELECT f.domain, CAST(count(*) AS BIGINT) AS files, CAST(count(p.rows) AS BIGINT) AS loaded_files,
       CAST(coalesce(sum(p.rows), 0) AS BIGINT) AS rows
FROM ae_files f LEFT JOIN per_file p ON p.domain = f.domain AND p.file_name = f.file_name
GROUP BY f.domain
