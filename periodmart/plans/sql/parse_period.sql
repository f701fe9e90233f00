SELECT DISTINCT period, period_date FROM parsed
