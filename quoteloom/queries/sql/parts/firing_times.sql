-- When each `chain` of the relation `input_events` fires, given its `moment`s and `cooldown_s`.
WITH RECURSIVE fired AS (
    SELECT chain, min(moment) AS moment FROM input_events GROUP BY chain
    UNION ALL
    SELECT fired.chain, min(later.moment)
    FROM fired JOIN input_events AS later
      ON later.chain = fired.chain AND later.moment >= fired.moment + to_seconds(later.cooldown_s)
    GROUP BY fired.chain
)
SELECT * FROM fired
