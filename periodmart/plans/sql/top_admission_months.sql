SELECT CAST(row_number() OVER (ORDER BY ae_admissions DESC NULLS LAST, period_date) AS INTEGER) AS rank,
       period_date, ae_admissions
FROM monthly
QUALIFY rank <= 10
