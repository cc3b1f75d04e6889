WITH counts AS (SELECT folder_date, symbol, count(*) AS snapshots FROM price_snapshots GROUP BY ALL)
SELECT folder_date, symbol,
       (sum(snapshots) OVER (PARTITION BY folder_date))::BIGINT AS day_snapshots, snapshots
FROM counts
QUALIFY snapshots * 100 >= day_snapshots
