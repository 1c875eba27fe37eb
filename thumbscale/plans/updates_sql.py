"""DuckDB SQL for the expected results of the incremental and streaming jobs."""

from thumbscale.plans.common_sql import (
    CELLS,
    COUNTS,
    RATE,
    clean,
    validated,
    with_band_all,
    with_chi2_test,
)
from thumbscale.plans.exports_sql import EXPORTED_REVIEWS

_CONTENT_COLUMNS = "app_id, updated_at, recommended, store_purchase, received_for_free, playtime_at_review"
_EVENTS = "(SELECT DISTINCT * FROM review_feed)"
_VERSIONS = f"""(
    SELECT review_id, 'export' AS origin, seq AS origin_id, {_CONTENT_COLUMNS}, '-infinity'::DATE AS known_from FROM raw_reviews
    UNION ALL SELECT review_id, 'feed', event_id, {_CONTENT_COLUMNS}, received_at::DATE FROM review_feed
)"""
_NEWEST_FIRST = (
    "ORDER BY updated_at DESC NULLS LAST, origin = 'feed' DESC, origin_id DESC"
)
_CURRENT_BY_DAY = f"""(
    SELECT * FROM (SELECT DISTINCT received_at::DATE AS as_of FROM review_feed) JOIN {_VERSIONS} ON known_from <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, review_id {_NEWEST_FIRST}) = 1
)"""
_CURRENT_IN_FEED = f"""(
    FROM {_VERSIONS} WHERE origin = 'feed' QUALIFY row_number() OVER (PARTITION BY review_id {_NEWEST_FIRST}) = 1
)"""

REVIEW_UPSERT = f"""
    SELECT * EXCLUDE (known_from) FROM {_VERSIONS}
    QUALIFY row_number() OVER (PARTITION BY review_id {_NEWEST_FIRST}) = 1
"""

RATE_TABLE_REFRESH = f"""
    SELECT as_of, band, free AS received_for_free, {COUNTS}, {RATE}
    FROM {clean(_CURRENT_BY_DAY)} GROUP BY as_of, band, free
"""

STREAM_EXPORT_RATES = f"""
    SELECT band, free AS received_for_free, {COUNTS}, {RATE} FROM {EXPORTED_REVIEWS} GROUP BY band, free
"""

STREAM_CLEAN_QUARANTINE = f"""
    SELECT event_id, review_id, status, if(status = 'kept', rec, NULL) AS rec, if(status = 'kept', band, NULL) AS band
    FROM {validated(_EVENTS)}
"""

STREAM_BIAS_MONITOR = with_chi2_test(
    f"SELECT band, {CELLS} FROM {with_band_all(clean(_EVENTS))} GROUP BY band"
)

STREAM_WINDOW_RATES = f"""
    SELECT window_start, free AS received_for_free, count(*) FILTER (NOT late) AS n,
        count(*) FILTER (NOT late AND rec = 1) AS pos, count(*) FILTER (late) AS n_late, {RATE}
    FROM (
        SELECT updated_at::DATE - unnest(range(7))::INT AS window_start, free, rec,
            received_at > updated_at + INTERVAL 24 HOUR AS late
        FROM {clean(_EVENTS)} WHERE updated_at IS NOT NULL
    )
    GROUP BY window_start, free
"""

STREAM_CURRENT_SCORES = f"""
    SELECT app_id, count(*) AS n, count(*) FILTER (free) AS n_free,
        100 * avg(rec) AS shown_score, 100 * avg(rec) FILTER (NOT free) AS paid_score
    FROM {clean(_CURRENT_IN_FEED)} GROUP BY app_id
"""
