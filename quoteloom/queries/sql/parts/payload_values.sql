-- Every payload entry of every message, as text and as a number.
WITH entries AS (
    SELECT message_id, payload, unnest(json_keys(payload)) AS field FROM {{envelopes}}
), input_texts AS (
    SELECT message_id, field, payload ->> field AS text FROM entries
)
SELECT * FROM {{numbers}}
