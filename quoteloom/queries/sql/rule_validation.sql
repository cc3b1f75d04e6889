WITH checked AS (
    SELECT * REPLACE (coalesce(source, '*') AS source),
           CASE WHEN ("operator" IN ('<', '>', '<=', '>=', '==')) IS NOT TRUE
                    THEN 'unknown_operator'
                WHEN symbol IS NULL OR field IS NULL OR threshold IS NULL THEN 'incomplete'
                ELSE 'valid' END AS status
    FROM (
        SELECT 'alert_rules' AS rule_set, * FROM alert_rules
        UNION ALL SELECT 'watch_rules', * FROM watch_rules
    )
)
SELECT rule_set, rule_id, source, status, (
           SELECT min(other.rule_id) FROM checked AS other
           WHERE own.status = 'valid' AND other.status = 'valid' AND other.rule_id < own.rule_id
             AND other.rule_set = own.rule_set AND other.field = own.field
             AND other."operator" = own."operator" AND other.threshold = own.threshold
             AND (other.symbol = own.symbol OR '*' IN (other.symbol, own.symbol))
             AND (other.source = own.source OR '*' IN (other.source, own.source))
       ) AS shares_with
FROM checked AS own
