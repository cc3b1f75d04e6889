WITH input_snapshots AS (SELECT * FROM price_snapshots)
SELECT * EXCLUDE (folder_date),
       strftime(folder_date, '%Y') AS year,
       strftime(folder_date, '%m') AS month,
       strftime(folder_date, '%d') AS day
FROM {{candidate_bars}}
WHERE volume >= 0
