WITH paired AS (
    SELECT *, log_return AS own, avg(log_return) OVER (PARTITION BY asset_class, time) AS market
    FROM {{log_returns}} WHERE log_return IS NOT NULL
)
SELECT symbol, exchange, asset_class, count(*) AS "returns",
       CASE WHEN max(market) > min(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN max(market) > min(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN max(market) > min(market) AND max(own) > min(own) THEN regr_r2(own, market) END
           AS r_squared
FROM paired
GROUP BY symbol, exchange, asset_class
HAVING count(*) >= 30
