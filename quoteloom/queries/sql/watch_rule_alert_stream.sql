WITH input_rules AS (SELECT * FROM watch_rules)
SELECT * FROM {{fired_matches}}
