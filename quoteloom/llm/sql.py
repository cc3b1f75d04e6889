"""Reference implementations of the corpus queries in plain DuckDB SQL.

The queries read each table from a view of the same name and favor clarity over performance.
Columns that depend on a model or on random sampling are omitted.
"""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS = _WORDS.replace("text", _LOWER.format("text"))

# DuckDB has no CRC-32, so this query also reads a "folds" view with doc_id and held_out columns.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

URL_RULE_MATCHES = f"""
WITH parts AS (
    SELECT page_id,
        {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, (
    SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
) AS rule
FROM parts
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size,
    (sum(len({_WORDS})) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_characters,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY n_characters DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, CASE WHEN len(words) = 0 THEN 1 ELSE greatest(len(words) - 3, 2) END),
        lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links,
    doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""
