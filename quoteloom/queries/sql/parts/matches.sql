-- Every tick with every rule of the relation `input_rules` that it meets, numbered per test.
SELECT message_id, rule_id, tick.symbol, received_at, field, number AS matched_value, message,
       dense_rank() OVER (ORDER BY tick.symbol, field, "operator", threshold) AS test_no,
       row_number() OVER (ORDER BY received_at, message_id, rule_id) AS match_no
FROM {{ticks}} AS tick
JOIN {{payload_values}} USING (message_id)
JOIN input_rules USING (field)
WHERE coalesce(input_rules.source, '*') IN ('*', asset_class)
  AND input_rules.symbol IN ('*', tick.symbol)
  AND CASE "operator" WHEN '<' THEN number < threshold WHEN '>' THEN number > threshold
                      WHEN '<=' THEN number <= threshold WHEN '>=' THEN number >= threshold
                      WHEN '==' THEN number = threshold END
