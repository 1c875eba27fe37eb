"""DuckDB reference SQL for the cleaning queries."""

from thumbscale.plans.common_sql import (
    BAND_TABLES,
    CELLS,
    COUNTS,
    RATE,
    REVIEWS,
    VALIDATED_ROWS,
    band,
    clean,
    difference,
    with_band_all,
    with_difference,
)

_VALID_FLAG_ROWS = (
    f"(SELECT * FROM {VALIDATED_ROWS} WHERE rec IS NOT NULL AND free IS NOT NULL)"
)
_RIGHT_CLOSED_BAND = """
    CASE WHEN mins > -60 AND mins <= 60 THEN '1_under1h' WHEN mins > 60 AND mins <= 600 THEN '2_1to10h'
         WHEN mins > 600 AND mins <= 6000 THEN '3_10to100h' WHEN mins > 6000 AND mins <= 6e10 THEN '4_over100h'
         ELSE 'none' END
"""
_LATEST_VERSIONS = """(
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, seq DESC) = 1
)"""

PROJECT_COLUMNS = """
    SELECT seq, recommended AS outcome, store_purchase AS second_exposure, received_for_free AS exposure,
        playtime_at_review AS measure
    FROM raw_reviews
"""
VALID_FLAGS = f"SELECT seq, recommended, received_for_free FROM {_VALID_FLAG_ROWS}"
ENCODE_OUTCOME = f"SELECT seq, rec FROM {VALIDATED_ROWS} WHERE rec IS NOT NULL"
PARSE_MEASURE = f"SELECT seq, mins, try_cast(trunc(mins) AS BIGINT) AS whole_mins FROM {VALIDATED_ROWS}"
NONNEGATIVE_MEASURE = f"SELECT seq, mins FROM {VALIDATED_ROWS} WHERE mins >= 0"
MEASURE_IN_HOURS = f"SELECT seq, mins / 60 AS hours FROM {VALIDATED_ROWS}"
BAND_LEFT_CLOSED = f"SELECT seq, mins, band FROM {VALIDATED_ROWS}"

CLEAN_REVIEWS = f"""
    SELECT seq, review_id, app_id, rec, free AS received_for_free, bought AS store_purchase,
        mins, mins / 60 AS hours, band
    FROM {REVIEWS}
"""

RECORD_COUNTS = f"SELECT count(*) AS n_loaded, count(*) FILTER (status = 'kept') AS n_clean FROM {VALIDATED_ROWS}"

CLASS_BALANCE = f"""
    SELECT rec, n, n / sum(n) OVER () AS share,
        (SELECT count(*) FROM raw_reviews) AS n_loaded, (sum(n) OVER ())::BIGINT AS n_clean
    FROM (SELECT rec, count(*) AS n FROM {REVIEWS} GROUP BY rec)
"""

BAND_RIGHT_CLOSED = f"""
    SELECT band, free AS received_for_free, {COUNTS}, {RATE}
    FROM (SELECT unnest([{_RIGHT_CLOSED_BAND}, 'all']) AS band, free, rec FROM {_VALID_FLAG_ROWS})
    GROUP BY band, free
"""

RULE_VARIANT_COMPARISON = f"""
    SELECT strict_band, truncated_band, right_closed_band,
        count(*) AS n, count(*) FILTER (free) AS n_free, sum(rec)::BIGINT AS pos,
        strict_band = truncated_band AND truncated_band = right_closed_band AS agree
    FROM (
        SELECT coalesce(band, 'none') AS strict_band, coalesce({band("trunc(mins)")}, 'none') AS truncated_band,
            {_RIGHT_CLOSED_BAND} AS right_closed_band, free, rec
        FROM {_VALID_FLAG_ROWS}
    )
    GROUP BY strict_band, truncated_band, right_closed_band
"""

REJECTED_VALUE_PROFILE = f"""
    WITH checked AS {VALIDATED_ROWS}
    SELECT column_name, raw_value, count(*) AS n, min(seq) AS first_seq
    FROM (
        SELECT 'recommended' AS column_name, recommended AS raw_value, seq FROM checked WHERE rec IS NULL
        UNION ALL SELECT 'received_for_free', received_for_free, seq FROM checked WHERE free IS NULL
        UNION ALL SELECT 'store_purchase', store_purchase, seq FROM checked WHERE bought IS NULL
        UNION ALL SELECT 'playtime_at_review', playtime_at_review, seq FROM checked WHERE band IS NULL
    )
    GROUP BY column_name, raw_value
"""

DROPPED_ROWS_BOUNDS = f"""
    SELECT band, unknown_free, unknown_paid, {difference()} AS diff_pp,
        {difference(b="b + unknown_free", c="c + unknown_paid")} AS low_pp,
        {difference(a="a + unknown_free", d="d + unknown_paid")} AS high_pp
    FROM (
        SELECT band, {CELLS}, count(*) FILTER (free AND rec IS NULL) AS unknown_free,
            count(*) FILTER (NOT free AND rec IS NULL) AS unknown_paid
        FROM {with_band_all(VALIDATED_ROWS)} WHERE free IS NOT NULL AND mins >= 0 GROUP BY band
    )
"""

REPEATED_REVIEW_EFFECT = with_difference(f"""
    SELECT 'every_row' AS basis, * FROM ({BAND_TABLES})
    UNION ALL SELECT 'latest_version', band, {CELLS} FROM {with_band_all(clean(_LATEST_VERSIONS))} GROUP BY band
""")
