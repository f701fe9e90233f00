SELECT period, org_code, parent_org, org_name, period_date FROM stg WHERE period_date = (SELECT d FROM latest)
