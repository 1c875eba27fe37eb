"""DuckDB reference SQL for the CSV export queries. Each file is parsed sequentially."""

from thumbscale.plans.common_sql import (
    CELLS,
    COUNTS,
    FLAG_VALUES,
    PREFIX_SIZES,
    RATE,
    band,
    clean,
    difference,
    number,
    validated,
    with_band_all,
    with_significance,
    with_difference,
)
from thumbscale.sources.lines import EXPORT_HEADER

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_COLUMN_NAMES = [name.replace(".", "_") for name in EXPORT_HEADER]

_LINES = """(
    SELECT file_id, line_text, row_number() OVER so_far AS line_no,
        sum(length(line_text) - length(replace(line_text, '"', ''))) OVER so_far % 2 = 0 AS ends_outside
    FROM export_lines WINDOW so_far AS (PARTITION BY file_id ORDER BY line_id)
)"""
_RECORD_TEXTS = f"""(
    SELECT file_id, min(line_no) AS first_line, count(*) AS n_lines, bool_or(ends_outside) AS complete,
        string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM (
        SELECT *, sum(ends_outside::INT) OVER (PARTITION BY file_id ORDER BY line_no) - ends_outside::INT AS record_no
        FROM {_LINES}
    )
    GROUP BY file_id, record_no HAVING first_line > 1 AND record_text <> ''
)"""
_SINGLE_LINE_TEXTS = f"""(
    SELECT file_id, line_no AS first_line, 1 AS n_lines, true AS complete, line_text AS record_text
    FROM {_LINES} WHERE line_no > 1 AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
)"""


def _parse_records(source: str) -> str:
    fields = ", ".join(
        f"nullif(fields[{position}], '') AS {name}"
        for position, name in enumerate(_COLUMN_NAMES, start=1)
    )
    return f"""(
        SELECT * EXCLUDE (fields), if(complete, len(fields), 0)::INT AS n_fields, {fields},
            author_playtime_at_review AS playtime_at_review
        FROM (
            SELECT *, list_transform(regexp_extract_all(record_text || ',', '{_FIELD_PATTERN},', 1),
                lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) AS fields
            FROM {source}
        )
    )"""


def _build_study_query(reviews_sql: str) -> str:
    return f"""
        SELECT report, band, flag, {COUNTS}, {RATE}
        FROM (
            SELECT rec, unnest(['total', 'channel', 'band', 'band_channel', 'purchase']) AS report,
                unnest(['all', 'all', band, band, 'all']) AS band,
                unnest(['all', received_for_free, 'all', received_for_free, if(bought IS NULL, NULL, store_purchase)])
                    AS flag
            FROM {reviews_sql}
        )
        WHERE flag IS NOT NULL GROUP BY report, band, flag
    """


def _replace_newlines(name: str) -> str:
    return f"replace(replace({name}, chr(13), ' '), chr(10), ' ') AS {name}"


_RECORDS = _parse_records(_RECORD_TEXTS)
_WELL_FORMED = f"(FROM {_RECORDS} WHERE n_fields = 23)"
_WELL_FORMED_LINES = f"(FROM {_parse_records(_SINGLE_LINE_TEXTS)} WHERE n_fields = 23)"
EXPORTED_REVIEWS = clean(_WELL_FORMED)

STUDY_RATES_MULTILINE = _build_study_query(EXPORTED_REVIEWS)
STUDY_RATES_LINEWISE = _build_study_query(clean(_WELL_FORMED_LINES))
WELL_FORMED_RECORDS = f"SELECT file_id, {', '.join(_COLUMN_NAMES)} FROM {_WELL_FORMED}"
WELL_FORMED_LINES = (
    f"SELECT file_id, {', '.join(_COLUMN_NAMES)} FROM {_WELL_FORMED_LINES}"
)

RATES_TSV_SINK = f"""
    SELECT received_for_free, band, pos AS positive, n AS total, printf('%.4f', rate) AS rate
    FROM (
        SELECT received_for_free, {band("trunc(mins)")} AS band, {COUNTS}, {RATE}
        FROM {validated(_RECORDS)} WHERE n_fields >= 23 AND rec IS NOT NULL AND free IS NOT NULL AND mins > -1
        GROUP BY 1, 2
    )
"""

HOURS_STUDY_FROM_FILES = f"""
    WITH loaded AS (
        SELECT rec, received_for_free AS flag, rec IS NOT NULL AND free IS NOT NULL AS kept, mins / 60 AS hours,
            CASE WHEN hours <= -1 THEN NULL WHEN hours <= 1 THEN '1_under1h' WHEN hours <= 10 THEN '2_1to10h'
                 WHEN hours <= 100 THEN '3_10to100h' WHEN hours <= 1e9 THEN '4_over100h' END AS band
        FROM {validated(_RECORDS)} WHERE complete AND n_fields <= 23
    )
    SELECT 'loaded' AS report, 'all' AS band, 'all' AS flag, count(*) AS n, NULL::DOUBLE AS rate FROM loaded
    UNION ALL SELECT 'kept', 'all', 'all', count(*), NULL FROM loaded WHERE kept
    UNION ALL SELECT 'channel', 'all', flag, count(*), avg(rec) FROM loaded WHERE kept GROUP BY flag
    UNION ALL SELECT 'band_channel', band, flag, count(*), avg(rec)
        FROM loaded WHERE kept AND band IS NOT NULL GROUP BY band, flag
"""

EXPORT_COLUMN_PROFILE = f"""
    WITH header AS (SELECT unnest(range(23))::INT AS field_no, unnest({list(EXPORT_HEADER)}) AS column_name),
    cells AS (
        SELECT unnest(range(23)) AS field_no, unnest(fields) AS cell
        FROM (SELECT [{", ".join(_COLUMN_NAMES)}] AS fields FROM {_WELL_FORMED})
        WHERE fields IS DISTINCT FROM {list(EXPORT_HEADER)}
    ),
    counts AS (
        SELECT field_no, column_name, count(cells.field_no) - count(cell) AS n_empty,
            count(*) FILTER (cell IN {FLAG_VALUES}) AS n_flag, count({number("cell")}) AS n_number,
            count(cell) - n_flag - n_number AS n_text, count(DISTINCT cell) AS n_distinct,
            min({number("cell")}) AS min_number, max({number("cell")}) AS max_number,
            coalesce(max(length(cell)), 0) AS max_length
        FROM header LEFT JOIN cells USING (field_no) GROUP BY field_no, column_name
    )
    SELECT field_no, column_name,
        CASE greatest(n_flag, n_number, n_text)
            WHEN 0 THEN 'empty' WHEN n_flag THEN 'flag' WHEN n_number THEN 'number' ELSE 'text' END AS kind,
        * EXCLUDE (field_no, column_name)
    FROM counts
"""

BIAS_STUDY_FROM_FILES = with_significance(f"""
    SELECT test, {CELLS}
    FROM (
        SELECT unnest(['all', band, 'purchase']) AS test, unnest([free, free, NOT bought]) AS free, rec
        FROM {EXPORTED_REVIEWS}
    )
    WHERE free IS NOT NULL GROUP BY test
""")

EXPORT_TO_CLEAN_TABLE = f"""
    SELECT file_id, if(kept, band, 'quarantine') AS destination, count(*) AS n,
        (sum(free::INT) FILTER (kept))::BIGINT AS n_free, (sum(rec) FILTER (kept))::BIGINT AS pos
    FROM (SELECT *, n_fields = 23 AND status = 'kept' AS kept FROM {validated(_RECORDS)})
    GROUP BY file_id, destination
"""

CSV_DROP_MALFORMED = f"""
    SELECT file_id, first_line AS line_no, n_fields, record_text, n_fields > 23 AS kept_if_lenient
    FROM {_RECORDS} WHERE complete AND n_fields <> 23
"""

RETENTION_COUNTERS = f"""
    WITH judged AS (SELECT if(n_fields = 23, status, 'malformed') AS status, file_id FROM {validated(_RECORDS)})
    SELECT status, count(file_id) AS n
    FROM unnest(['malformed', 'bad_outcome', 'bad_exposure', 'bad_measure', 'negative_measure', 'kept']) known(status)
    LEFT JOIN judged USING (status) GROUP BY status
"""

LINEWISE_LOSS_BIAS = with_difference(f"""
    SELECT shape, band, {CELLS}
    FROM (
        SELECT unnest([if(n_lines = 1, 'single_line', 'multi_line'), 'all']) AS shape, band, free, rec
        FROM {with_band_all(EXPORTED_REVIEWS)}
    )
    GROUP BY shape, band
""")

LINE_PREFIX_STUDIES = f"""
    WITH cuts AS (
        SELECT file_id, line_no - 1 AS n_lines, NOT ends_outside AS ends_in_quotes FROM {_LINES}
        QUALIFY list_contains({PREFIX_SIZES}, line_no - 1) OR line_no = max(line_no) OVER (PARTITION BY file_id)
    )
    SELECT file_id, n_lines, ends_in_quotes, a + b + c + d AS n, {difference()} AS diff_pp
    FROM (
        SELECT cuts.*, {CELLS}
        FROM cuts LEFT JOIN {EXPORTED_REVIEWS} reviews
            ON cuts.file_id = reviews.file_id AND reviews.first_line + reviews.n_lines - 2 <= cuts.n_lines
        GROUP BY ALL
    )
"""

CSV_TRUNCATED_TAIL = f"""
    SELECT file_id, files.n_lines, coalesce(bool_or(NOT complete), false) AS truncated,
        coalesce(max(found.n_lines) FILTER (NOT complete), 0) AS dropped_lines, count(*) FILTER (complete) AS n_records
    FROM (SELECT file_id, count(*) AS n_lines FROM export_lines GROUP BY file_id) files
    LEFT JOIN {_RECORD_TEXTS} found USING (file_id)
    GROUP BY file_id, files.n_lines
"""

_REWRITTEN_FIELDS = (
    "seq",
    "review_id",
    "body",
    "recommended",
    "received_for_free",
    "playtime_at_review",
)
CSV_REWRITE_SPLITTABLE = f"SELECT file_id, {', '.join(map(_replace_newlines, _REWRITTEN_FIELDS))} FROM {_WELL_FORMED}"

# Expected output of the read mode audit. Partition counts are excluded because they depend on the cluster.
READ_MODE_COUNTS = f"""
    WITH truth AS (SELECT file_id, first_line FROM {_WELL_FORMED}),
    by_line AS (SELECT file_id, first_line FROM {_WELL_FORMED_LINES})
    SELECT unnest(['multiline', 'parallel']) AS read_mode, (SELECT count(*) FROM export_lines) AS physical_lines,
        (SELECT count(*) FROM truth) AS records_kept, 0::BIGINT AS records_lost, 0::BIGINT AS records_false
    UNION ALL
    SELECT 'linewise', (SELECT count(*) FROM export_lines), (SELECT count(*) FROM by_line),
        (SELECT count(*) FROM (FROM truth EXCEPT FROM by_line)), (SELECT count(*) FROM (FROM by_line EXCEPT FROM truth))
"""
