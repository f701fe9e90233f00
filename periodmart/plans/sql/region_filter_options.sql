SELECT DISTINCT current_parent_org FROM dataset WHERE current_parent_org IS NOT NULL ORDER BY 1
