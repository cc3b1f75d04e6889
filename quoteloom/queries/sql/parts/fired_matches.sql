-- The matches of the relation `input_rules` that pass a cooldown of five minutes.
WITH input_events AS MATERIALIZED (
    SELECT *, test_no AS chain, received_at AS moment, 300 AS cooldown_s FROM {{matches}}
)
SELECT message_id, rule_id, symbol, received_at, field, matched_value, message
FROM input_events JOIN {{firing_times}} USING (chain, moment)
QUALIFY match_no = min(match_no) OVER (PARTITION BY chain, moment)
