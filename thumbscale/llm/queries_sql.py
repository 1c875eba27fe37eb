"""DuckDB reference SQL for the queries with exact results, using brute-force comparison by value."""

import string

_SPACED_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERED = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split(text: str, pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{pattern}')"


def _flag_repeated_symbols(symbols: str, window_size: int) -> str:
    """Build a subquery of each document's symbols and positions, flagging those in duplicate windows as ``removed``."""
    return f"""(
        WITH symbols AS (
            SELECT doc_id, unnest(own) AS symbol, unnest(range(len(own))) AS place, len(own) AS n
            FROM (SELECT doc_id, {symbols} AS own FROM documents)
        ),
        windows AS (
            SELECT *, string_agg(symbol, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING) AS passage
            FROM symbols
        ),
        starts AS (
            SELECT doc_id, symbol, place, place + {window_size} <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
            FROM windows
        )
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {window_size - 1} PRECEDING) AS removed
        FROM starts
    )"""


SUBSTRING_DEDUP = f"""
    SELECT doc_id, count(symbol) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(symbol, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN {_flag_repeated_symbols(_split("text", _SPACED_WORD), 35)} USING (doc_id) GROUP BY doc_id
"""

SUFFIX_DEDUP = f"""
    WITH bytes AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
        FROM {_flag_repeated_symbols(_split("hex(text)", ".."), 200)}
    )
    SELECT doc_id, count(symbol) AS n_bytes, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (opens_span) AS n_spans,
        sha256(unhex(coalesce(string_agg(symbol, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM documents LEFT JOIN bytes USING (doc_id) GROUP BY doc_id
"""

DECONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_split(_LOWERED, _PLAIN_WORD)} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_split(_LOWERED, _PLAIN_WORD)} AS words FROM benchmark),
    item_windows AS (
        SELECT item, least(len(words), 10) AS size,
            unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1 : i + 10])) AS passage
        FROM items WHERE len(words) > 0
    ),
    doc_windows AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS first_word,
            unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1 : i + size])) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs)
    ),
    hits AS (
        SELECT doc_id, item, unnest(range(first_word, first_word + size)) AS word
        FROM doc_windows JOIN item_windows USING (size, passage)
    )
    SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DEDUP = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id,
            unnest(list_transform(range(greatest(len(words) - 3, 1)), lambda i: words[i + 1 : i + 4])) AS shingle
        FROM (SELECT doc_id, {_split(_LOWERED, _SPACED_WORD)} AS words FROM documents) WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS near, b.doc_id AS far FROM sized a JOIN sized b USING (shingle) GROUP BY near, far
        HAVING 100 * count(*) >= 80 * (max(a.n_shingles + b.n_shingles) - count(*))
    ),
    reached(doc_id, near) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, far FROM reached JOIN links USING (near)
    )
    SELECT doc_id, n_shingles, min(near) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
