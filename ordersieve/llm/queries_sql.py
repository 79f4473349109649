"""Brute-force DuckDB SQL reference implementations of the queries that have exact results."""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
    first(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY normalised) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(normalised) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY normalised ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

NEAR_COPIES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order) AS shingle
    FROM words
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word) OVER in_order IS NOT NULL
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINE_RUNS = r"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM lines
    WHERE trimmed != ''
),
runs AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_order AS last_line,
        [trimmed, lead(trimmed) OVER in_order, lead(trimmed, 2) OVER in_order] AS content
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM runs WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM later
),
cleaned AS (
    SELECT doc_id, count(gone) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, md5(body) AS digest,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, string_split(body, chr(10)) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(
        regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+'
    ) AS normalised
    FROM (
        SELECT doc_id, source, digest, unnest(lines) AS line,
            count(DISTINCT digest) OVER (PARTITION BY source) AS host_texts
        FROM texts
    )
    WHERE len(normalised) > 0
),
judged_lines AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normalised)
        > greatest(5, 0.001 * host_texts) AS is_boilerplate
    FROM lines
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines,
        count(*) FILTER (is_boilerplate) AS removed_lines,
        sum(len(normalised)) FILTER (is_boilerplate)::BIGINT AS removed_words
    FROM judged_lines
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(dup_lines, 0) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
    coalesce(removed_lines, 0) AS n_removed_lines,
    coalesce(removed_words, 0) AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
"""
