WITH input_rules AS (SELECT * FROM alert_rules),
hits AS MATERIALIZED {{matches}},
input_events AS MATERIALIZED (
    SELECT DISTINCT cooldown_s, symbol, concat(test_no, '/', cooldown_s) AS chain,
           received_at AS moment
    FROM (SELECT *, unnest([60, 300, 900, 3600]) AS cooldown_s FROM hits)
), hourly AS (
    SELECT cooldown_s, symbol, count(*) AS fired
    FROM input_events JOIN {{firing_times}} USING (chain, moment)
    GROUP BY cooldown_s, symbol, date_trunc('hour', moment)
    UNION ALL
    SELECT 0, symbol, count(*) FROM hits GROUP BY symbol, date_trunc('hour', received_at)
)
SELECT cooldown_s, symbol, matches, sum(fired)::BIGINT AS alerts, max(fired) AS peak_hour_alerts
FROM hourly JOIN (SELECT symbol, count(*) AS matches FROM hits GROUP BY symbol) USING (symbol)
GROUP BY ALL
