WITH input_bars AS (SELECT * FROM bar_history)
SELECT strftime(time, '%Y') AS year, strftime(time, '%m') AS month, strftime(time, '%d') AS day,
       * EXCLUDE (time)
FROM {{digests}}
