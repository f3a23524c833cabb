"""DuckDB SQL reference implementations of selected corpus queries. Used only by tests, never by jobs."""

from fixcast.llm.quality import STOP_WORDS

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT kind, id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'item' AS kind, item_id AS id, text FROM benchmark UNION ALL SELECT 'doc', doc_id, text FROM documents)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE kind = 'doc'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE kind = 'doc'
"""

URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, place, line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM (
        SELECT doc_id, unnest(all_lines) AS line, unnest(range(len(all_lines))) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS all_lines FROM documents)
    )
), keys AS (
    SELECT key, key != '' AND count(DISTINCT doc_id) >= 10 AS is_shared FROM lines GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_shared) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_shared), '')) AS kept_sha256
FROM lines JOIN keys USING (key) GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), marked AS (
    SELECT doc_id, word, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS is_repeated
    FROM (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS recurs FROM phrases)
), by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (is_repeated) AS n_repeat_words,
           count(*) FILTER (word IN {(*STOP_WORDS, *map(str.capitalize, STOP_WORDS))}) AS n_stop_words
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
), measures AS (
    SELECT by_word.*, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '^[[:space:]]*[-*•‣◦][[:space:]]')]) AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[[:space:]]*$')]) AS n_ellipsis_lines
    FROM texts JOIN by_word USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(50 * n_stop_words < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_lines', NULL),
        if(2 * n_ellipsis_lines > n_lines, 'ellipsis_lines', NULL)
    ) AS failed_rules
    FROM measures
)
"""
