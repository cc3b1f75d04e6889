-- The days on which each asset class has any bar, numbered.
SELECT asset_class, time, row_number() OVER (PARTITION BY asset_class ORDER BY time) AS day_no
FROM (SELECT DISTINCT asset_class, time FROM bar_history)
