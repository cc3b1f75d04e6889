SELECT asset_class,
       strftime(time, '%Y') AS year, strftime(time, '%m') AS month, strftime(time, '%d') AS day,
       count(*) AS bars,
       coalesce(sum(volume) FILTER (isfinite(volume) AND volume >= 0), 0) AS total_volume,
       max(written_at) AS last_written_at
FROM (SELECT DISTINCT * FROM bar_history)
GROUP BY asset_class, time
