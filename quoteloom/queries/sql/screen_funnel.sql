WITH candidates AS (
    FROM {{sheet_ratios}} WHERE fetched_on = (SELECT max(fetched_on) FROM ratio_sheets)
), failures AS (
    FROM {{first_failures}} SEMI JOIN candidates USING (symbol, fetched_on)
)
SELECT threshold_id, screen, field, status,
       (SELECT count(*) FROM candidates) - count(*) FILTER (failed_id < threshold_id)
           AS rows_before,
       (SELECT count(*) FROM candidates) - count(*) FILTER (failed_id <= threshold_id)
           AS rows_after
FROM {{checked_thresholds}} LEFT JOIN failures USING (screen)
GROUP BY threshold_id, screen, field, status
