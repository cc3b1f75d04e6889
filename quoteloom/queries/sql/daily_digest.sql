SELECT * EXCLUDE (year, month, day), year, month, day
FROM {{digest_backfill}}
WHERE concat_ws('-', year, month, day)::DATE = {{last_bar_day}}
