SELECT rule_id, count(hit.message_id) AS matches, count(alert.message_id) AS fired,
       matches - fired AS suppressed, count(DISTINCT alert.symbol) AS symbols,
       min(alert.received_at) AS first_fired_at, max(alert.received_at) AS last_fired_at
FROM alert_rules
LEFT JOIN {{rule_matches}} AS hit USING (rule_id)
LEFT JOIN {{price_alert_stream}} AS alert USING (rule_id, message_id)
GROUP BY rule_id
