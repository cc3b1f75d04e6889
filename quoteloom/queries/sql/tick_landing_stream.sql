SELECT * EXCLUDE (sent_at, value) FROM {{ticks}}
