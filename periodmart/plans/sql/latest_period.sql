SELECT d AS latest_period_date FROM latest
