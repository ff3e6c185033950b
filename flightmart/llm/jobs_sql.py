"""DuckDB reference queries over `documents` for the text jobs that have an exact expected result."""

QUALITY_RULE_RESULTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT text_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), phrases AS (
    SELECT text_id, place, list(word) OVER (
               PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS phrase
    FROM placed
), recurring AS (
    SELECT text_id, place FROM phrases WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY text_id, phrase) > 1
), repeats AS (
    SELECT text_id, count(DISTINCT covered) AS repeated
    FROM (SELECT text_id, unnest(range(place, place + 5)) AS covered FROM recurring)
    GROUP BY text_id
), counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           list_max(map_values(list_histogram(words))) AS n_top_word,
           len([w FOR w IN words IF regexp_matches(w, '[^0-9[:punct:]]')]) AS n_lettered_words,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits
    FROM texts LEFT JOIN repeats USING (text_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND n_dup_lines <= 0.5 * n_lines
           AND n_top_word <= greatest(10, 0.3 * n_words)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND n_lettered_words >= 0.6 * n_words
           AND n_symbols <= 0.1 * n_words
           AND n_capitals <= 0.4 * word_chars
           AND n_digits <= 0.5 * word_chars AS kept
FROM counts
"""

REPEAT_REMOVAL_COUNTS = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, encode(coalesce(text, '')) AS bytes
    FROM documents
), windows AS (
    SELECT text_id, doc_id, start, bytes[start + 1:start + 50] AS content
    FROM (SELECT *, unnest(range(octet_length(bytes) - 49)) AS start FROM texts)
), repeated AS (
    SELECT text_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), gaps AS (
    SELECT text_id, start, lag(start) OVER (PARTITION BY text_id ORDER BY start) + 50 AS reached
    FROM repeated
), cuts AS (
    SELECT text_id, max(start) + 50 AS tail,
           list([coalesce(reached, 0), start] ORDER BY start)
               FILTER (reached IS NULL OR reached < start) AS stretches
    FROM gaps GROUP BY text_id
), rests AS (
    SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(len(stretches), 0) AS n_spans,
           unhex(concat(
               array_to_string([hex(bytes[s[1] + 1:s[2]]) FOR s IN stretches], ''),
               hex(bytes[coalesce(tail, 0) + 1:])
           )) AS kept
    FROM texts LEFT JOIN cuts USING (text_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
       sha256(kept) AS kept_sha256
FROM rests
"""
