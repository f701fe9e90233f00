SELECT * FROM monthly ORDER BY ae_admissions DESC NULLS LAST, period_date LIMIT 10000
