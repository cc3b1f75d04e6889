WITH latest AS (
    SELECT symbol, exchange, asset_class, time, open, high, low, close, volume,
           round(COLUMNS('^(sma|bb_|rsi|macd).*'), 8),
           round((close - open) / nullif(open, 0) * 100, 8) AS pct_change
    FROM {{technical_full_recompute}}
), readings AS (
    UNPIVOT latest ON COLUMNS(* EXCLUDE (symbol, exchange, asset_class, time))
    INTO NAME field VALUE number
)
SELECT readings.symbol, exchange, asset_class, rule_id, time, field, number AS matched_value,
       message
FROM readings JOIN alert_rules USING (field)
WHERE coalesce(source, '*') IN ('*', asset_class)
  AND alert_rules.symbol IN ('*', readings.symbol) AND isfinite(number)
  AND CASE "operator" WHEN '<' THEN number < threshold WHEN '>' THEN number > threshold
                      WHEN '<=' THEN number <= threshold WHEN '>=' THEN number >= threshold
                      WHEN '==' THEN number = threshold END
