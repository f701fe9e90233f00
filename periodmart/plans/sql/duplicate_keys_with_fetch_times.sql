timed AS (
    SELECT s.period, s.org_code, f.fetched_at
    FROM staged s JOIN ae_files f ON f.file_id = s.file_id
)
SELECT period, org_code, CAST(count(*) AS BIGINT) AS row_count, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM timed GROUP BY period, org_code HAVING count(*) > 1
