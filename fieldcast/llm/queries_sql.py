"""DuckDB queries for the corpus reports that can be expressed in SQL."""

from fieldcast.llm.quality import STOP_WORDS

_STOP_WORDS = sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})

QUALITY_RULES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, place, [word, lead(word) OVER next, lead(word, 2) OVER next] AS three
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1), range(3) s(step)
    GROUP BY row_no
),
counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[0-9]')) AS digits,
        len(regexp_extract_all(body, '\p{{Lu}}{{2,}}')) AS shouted,
        len([w FOR w IN words IF w IN {_STOP_WORDS}]) AS stop_words,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')]) AS bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]{{0,3}}$')]) AS ellipses
    FROM texts LEFT JOIN repeats USING (row_no)
),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(10 * digits > 3 * word_chars, 'digits', NULL),
        if(10 * shouted > 3 * n_words, 'shouting', NULL),
        if(50 * stop_words < n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(2 * ellipses > n_lines, 'ellipsis_lines', NULL)) AS broken_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    broken_rules = '' AS kept, broken_rules
FROM judged
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS pieces
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
pieces AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY row_no ORDER BY piece_no) AS piece_end
    FROM (
        SELECT row_no, is_item, id, unnest(pieces) AS piece,
            generate_subscripts(pieces, 1) AS piece_no
        FROM texts
    )
),
words AS MATERIALIZED (
    SELECT row_no, is_item, id, piece_end - length(piece) AS piece_start, piece_end,
        row_number() OVER in_text AS place,
        list(piece) OVER (in_text ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM pieces WHERE regexp_matches(piece, '^[^\x00-\x2F\x3A-\x60\x7B-\x7F]')
    WINDOW in_text AS (PARTITION BY row_no ORDER BY piece_no)
),
windows AS (SELECT id, onward FROM words WHERE is_item AND (place = 1 OR len(onward) = 10)),
occurrences AS (
    SELECT row_no, place, width, windows.id::VARCHAR AS item_id
    FROM (
        SELECT row_no, place, width, onward[:width] AS onward
        FROM words, (SELECT DISTINCT len(onward) AS width FROM windows)
        WHERE NOT is_item AND width <= len(onward)
    ) JOIN windows USING (onward)
),
stretches AS (
    SELECT row_no, count(*) AS hit, min(piece_start) AS span_start, max(piece_end) AS span_end
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY row_no ORDER BY place) AS stretch
        FROM words SEMI JOIN (
            SELECT row_no, unnest(range(place, place + width)) AS place FROM occurrences
        ) USING (row_no, place)
    )
    GROUP BY row_no, stretch
)
SELECT id AS doc_id,
    (SELECT count(*) FROM words WHERE row_no = t.row_no) AS n_words,
    (SELECT coalesce(sum(hit), 0) FROM stretches WHERE row_no = t.row_no)::BIGINT AS n_hit,
    (SELECT count(DISTINCT item_id) FROM occurrences WHERE row_no = t.row_no) AS n_items,
    sha256(coalesce((
        SELECT string_agg(DISTINCT item_id, ',' ORDER BY item_id)
        FROM occurrences WHERE row_no = t.row_no
    ), '')) AS items_sha256,
    row_no IN (SELECT row_no FROM stretches) AS contaminated,
    coalesce((
        SELECT string_agg(span_start || ':' || span_end, ',' ORDER BY span_start)
        FROM stretches WHERE row_no = t.row_no
    ), '') AS spans
FROM texts t WHERE NOT is_item
"""
