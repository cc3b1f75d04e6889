WITH input_rules AS (SELECT * FROM alert_rules)
SELECT * FROM {{fired_matches}}
