SELECT DISTINCT "Org" FROM dataset WHERE "Org" IS NOT NULL ORDER BY 1
