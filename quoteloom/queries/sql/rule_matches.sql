WITH input_rules AS (SELECT * FROM alert_rules)
SELECT * EXCLUDE (test_no, match_no) FROM {{matches}}
