WITH hourly AS (
    SELECT date_trunc('hour', received_at) AS hour_start, symbol,
           last(tick.pct_change ORDER BY received_at, message_id)
               FILTER (tick.pct_change IS NOT NULL) AS pct_change,
           round(sum(tick.volume), 4) AS volume
    FROM {{ticks}} AS tick GROUP BY 1, 2
), entries AS (
    SELECT 'gainer' AS category, pct_change AS score, * FROM hourly WHERE pct_change > 0
    UNION ALL SELECT 'loser', -pct_change, * FROM hourly WHERE pct_change < 0
    UNION ALL SELECT 'volume', volume, * FROM hourly WHERE volume IS NOT NULL
)
SELECT hour_start, category,
       (row_number() OVER (PARTITION BY hour_start, category ORDER BY score DESC, symbol))::INT
           AS rank,
       symbol, pct_change, volume
FROM entries
QUALIFY rank <= 10
