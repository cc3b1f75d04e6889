-- Every threshold with its status.
SELECT *,
       CASE WHEN field NOT IN ('pe_ratio', 'pb_ratio', 'roe', 'de_ratio', 'current_ratio')
                THEN 'unknown_field'
            WHEN value IS NULL THEN 'no_value'
            WHEN op NOT IN ('<', '>', '<=', '>=', '==') THEN 'unknown_op'
            ELSE 'applied' END AS status
FROM screen_thresholds
