WITH flagged AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY symbol ORDER BY window_start)
               AS is_first
    FROM {{sliding_price_stats}}
    WHERE price_count >= 5 AND std_dev >= 0.5 - 1e-9
), numbered AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY symbol ORDER BY window_start) AS episode
    FROM flagged
), episodes AS (
    SELECT symbol, min(window_start) AS episode_start, max(window_end) AS episode_end,
           count(*) AS bursts, max(std_dev) AS peak_std_dev
    FROM numbered GROUP BY symbol, episode
)
SELECT episodes.*, count(price) AS price_count
FROM episodes JOIN {{ticks}} USING (symbol)
WHERE received_at >= episode_start AND received_at < episode_end
GROUP BY ALL
