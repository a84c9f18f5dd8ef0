SELECT * FROM load_readings WHERE respondent IN ('NWPX') AND type IN ('D')
