-- For every sheet and screen that it does not pass, the first threshold that it fails.
WITH ratios AS (
    SELECT * FROM {{sheet_ratios}}
    UNPIVOT INCLUDE NULLS (ratio FOR field IN (pe_ratio, pb_ratio, roe, de_ratio, current_ratio))
)
SELECT symbol, fetched_on, screen,
       min(threshold_id) AS failed_id, arg_min(field, threshold_id) AS failed_field
FROM ratios JOIN {{checked_thresholds}} USING (field)
WHERE status = 'applied'
  AND (CASE op WHEN '<' THEN ratio < value WHEN '>' THEN ratio > value
               WHEN '>=' THEN ratio >= value WHEN '==' THEN ratio = value
               ELSE ratio <= value END) IS NOT TRUE
GROUP BY symbol, fetched_on, screen
