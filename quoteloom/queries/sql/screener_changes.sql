WITH failures AS (FROM {{first_failures}} WHERE screen = 'default'),
passes AS (
    SELECT symbol, fetched_on AS passed_on
    FROM {{sheet_ratios}} ANTI JOIN failures USING (symbol, fetched_on)
), steps AS (
    SELECT fetched_on, lag(fetched_on) OVER (ORDER BY fetched_on) AS previous_fetch
    FROM (SELECT DISTINCT fetched_on FROM ratio_sheets)
    QUALIFY previous_fetch IS NOT NULL
), in_now AS (SELECT steps.*, symbol FROM steps JOIN passes ON passed_on = fetched_on),
in_before AS (SELECT steps.*, symbol FROM steps JOIN passes ON passed_on = previous_fetch),
changes AS (
    SELECT *, 'entered' AS change, previous_fetch AS failed_on
    FROM (FROM in_now EXCEPT FROM in_before)
    UNION ALL SELECT *, 'left', fetched_on FROM (FROM in_before EXCEPT FROM in_now)
)
SELECT changes.fetched_on, changes.symbol, previous_fetch, change,
       coalesce(failed_field, 'no_sheet') AS cause
FROM changes
LEFT JOIN failures ON failures.symbol = changes.symbol AND failures.fetched_on = failed_on
