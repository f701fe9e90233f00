SELECT array_to_string(header, '|') AS header_text, CAST(len(header) AS INTEGER) AS column_count,
       CAST(count(*) AS BIGINT) AS file_count, CAST(count(DISTINCT domain) AS BIGINT) AS domain_count,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ae_files WHERE header IS NOT NULL GROUP BY header
