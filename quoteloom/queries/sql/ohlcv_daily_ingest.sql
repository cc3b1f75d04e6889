SELECT * FROM {{ohlcv_backfill}}
WHERE concat_ws('-', year, month, day)::DATE = (SELECT max(folder_date) FROM price_snapshots)
