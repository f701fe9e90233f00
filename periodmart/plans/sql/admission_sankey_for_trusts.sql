top_trusts AS (
    SELECT "Org" FROM admission_edges WHERE "Target" = 'Emergency Admissions'
    GROUP BY "Org" ORDER BY sum("Value") DESC NULLS LAST, "Org" LIMIT 3
)
SELECT "Source", "Target", CAST(sum("Value") AS BIGINT) AS sum_value
FROM admission_edges
WHERE "Org" IN (SELECT "Org" FROM top_trusts) AND current_parent_org <> 'No current assignment'
GROUP BY ALL ORDER BY "Source", "Target"
