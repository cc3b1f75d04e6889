WITH runs AS (
    SELECT strftime(download, '%Y') AS year, printf('%02d', week(download)) AS week,
           max(download) AS fetched_on,
           unnest((SELECT list(DISTINCT screen) FROM screen_thresholds)) AS screen
    FROM (SELECT fetched_on AS download FROM ratio_sheets)
    GROUP BY 1, 2
)
SELECT year, week, screen, symbol, fetched_on, pe_ratio, pb_ratio, roe, de_ratio, current_ratio
FROM runs JOIN {{sheet_ratios}} USING (fetched_on)
ANTI JOIN {{first_failures}} USING (symbol, fetched_on, screen)
