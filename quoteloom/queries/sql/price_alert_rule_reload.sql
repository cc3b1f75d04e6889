WITH input_rules AS (SELECT * FROM alert_rules),
reload AS (SELECT min(received_at)::DATE + INTERVAL 4 HOUR FROM tick_messages),
input_events AS MATERIALIZED (
    SELECT *, test_no AS chain, received_at AS moment, 300 AS cooldown_s,
           if(received_at < (FROM reload), 1, 2) AS run
    FROM {{matches}}
    WHERE received_at >= (FROM reload)
       OR rule_id IN (SELECT rule_id FROM alert_rules WHERE symbol = '*')
)
SELECT message_id, rule_id, symbol, received_at, field, matched_value, message, run
FROM input_events JOIN {{firing_times}} USING (chain, moment)
QUALIFY match_no = min(match_no) OVER (PARTITION BY chain, moment)
