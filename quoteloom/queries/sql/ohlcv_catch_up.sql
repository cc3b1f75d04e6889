WITH input_snapshots AS (SELECT * FROM price_snapshots),
landed AS (
    SELECT folder_date,
           CASE WHEN marked_at IS NULL THEN 'first_run'
                WHEN max(stored_at) > marked_at THEN 'rerun' ELSE 'skipped' END AS action,
           count(*) AS snapshots,
           count(*) FILTER (time IS NOT NULL AND isfinite(price)) AS usable
    FROM price_snapshots LEFT JOIN ingest_markers USING (folder_date)
    GROUP BY folder_date, marked_at
), ingested AS (
    SELECT folder_date, snapshots, usable,
           count(symbol) FILTER (volume >= 0) AS bars_written,
           count(symbol) - bars_written AS bars_dropped,
           coalesce(sum(volume) FILTER (volume >= 0), 0) AS total_volume
    FROM landed LEFT JOIN {{candidate_bars}} USING (folder_date)
    WHERE action <> 'skipped'
    GROUP BY folder_date, snapshots, usable
)
SELECT folder_date, action, ingested.* EXCLUDE (folder_date)
FROM landed LEFT JOIN ingested USING (folder_date)
