WITH marked AS (SELECT * FROM price_snapshots JOIN ingest_markers USING (folder_date)),
first_run AS (
    WITH input_snapshots AS (SELECT * FROM marked WHERE stored_at <= marked_at)
    SELECT folder_date, symbol, exchange, asset_class, close AS old_close, volume AS old_volume
    FROM {{candidate_bars}} WHERE volume >= 0
), second_run AS (
    WITH input_snapshots AS (SELECT * FROM marked)
    SELECT * FROM {{candidate_bars}} WHERE volume >= 0
), late AS (
    SELECT folder_date, symbol, exchange, asset_class, stored_at
    FROM marked WHERE stored_at > marked_at AND time IS NOT NULL AND isfinite(price)
)
SELECT folder_date, symbol, exchange, asset_class,
       CASE WHEN count(old_close) = 0 THEN 'added'
            WHEN count(close) = 0 THEN 'removed' ELSE 'restated' END AS change,
       count(stored_at) AS late_snapshots,
       max(old_close) AS old_close, max(old_volume) AS old_volume,
       max(open) AS open, max(high) AS high, max(low) AS low, max(close) AS close,
       max(volume) AS volume
FROM (FROM first_run UNION ALL BY NAME FROM second_run UNION ALL BY NAME FROM late) AS facts
GROUP BY folder_date, symbol, exchange, asset_class
HAVING late_snapshots > 0 AND count(*) > late_snapshots
