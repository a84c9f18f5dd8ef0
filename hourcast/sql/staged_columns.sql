SELECT subba, period, value, pull_id, pulled_at FROM load_readings
