SELECT message_id, rule_id,
       concat_ws(
           chr(10),
           '🚨 *Price Alert*',
           printf('*Symbol:* `%s` | *Time:* `%s`', symbol, coalesce(left(sent_at, 19), '')),
           concat('*Signal:* ', message),
           printf('*Price:* `%.2f` | *Change:* `%+.2f%%`',
                  coalesce(nullif(price, 0), 0), coalesce(nullif(pct_change, 0), 0))
       ) AS alert_text,
       if(length(alert_text) > 500, 'failed', 'sent') AS status
FROM {{price_alert_stream}} JOIN {{ticks}} USING (message_id, symbol)
