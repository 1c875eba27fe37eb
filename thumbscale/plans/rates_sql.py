"""DuckDB SQL for the rate queries."""

from thumbscale.plans.common_sql import COUNTS, GAME_TABLES, RATE, REVIEWS

RATE_BY_CHANNEL = (
    f"SELECT free AS received_for_free, {COUNTS}, {RATE} FROM {REVIEWS} GROUP BY free"
)
RATE_BY_BAND_CHANNEL = f"SELECT band, free AS received_for_free, {COUNTS}, {RATE} FROM {REVIEWS} GROUP BY band, free"
RATE_BY_BAND = f"SELECT band, {COUNTS}, {RATE} FROM {REVIEWS} GROUP BY band"

RATE_BY_PURCHASE = f"""
    SELECT bought AS store_purchase, {COUNTS}, {RATE} FROM {REVIEWS} WHERE bought IS NOT NULL GROUP BY bought
"""

RATE_CUBE = f"""
    SELECT coalesce(level, 'all') AS band, coalesce(channel, 'all') AS received_for_free,
        coalesce(purchase, 'all') AS store_purchase, {COUNTS}, {RATE}
    FROM (
        SELECT band AS level, received_for_free AS channel,
            if(bought IS NULL, 'invalid', store_purchase) AS purchase, rec
        FROM {REVIEWS}
    )
    GROUP BY CUBE (level, channel, purchase) HAVING count(*) > 0
"""

ORDERED_RATES = f"""
    SELECT app_id, band, free AS received_for_free, {COUNTS}, {RATE},
        row_number() OVER (ORDER BY app_id, band, free) AS place,
        row_number() OVER (ORDER BY app_id, free, band) AS place_by_channel
    FROM {REVIEWS} GROUP BY app_id, band, free
"""

PLAYTIME_RATE_CURVE = f"""
    WITH edges AS (SELECT 0.0::DOUBLE AS from_mins UNION ALL SELECT pow(2, range) FROM range(1024)),
    bins AS (
        SELECT from_mins, free AS received_for_free, {COUNTS}, pos / n AS rate
        FROM {REVIEWS} reviews ASOF JOIN edges ON reviews.mins >= edges.from_mins GROUP BY from_mins, free
    ),
    intervals AS (
        SELECT *, (rate + 3.8416 / (2 * n)) / (1 + 3.8416 / n) AS centre,
            1.96 * sqrt(rate * (1 - rate) / n + 3.8416 / (4 * n * n)) / (1 + 3.8416 / n) AS half
        FROM bins
    )
    SELECT * EXCLUDE (centre, half), if(pos = 0, 0, centre - half) AS low, if(pos = n, 1, centre + half) AS high
    FROM intervals
"""

PLAYTIME_BALANCE = f"""
    WITH scoped AS (SELECT unnest([app_id, NULL]) AS app_id, free, mins FROM {REVIEWS}),
    ranked AS (
        SELECT *, count(*) FILTER (free) OVER up_to / count(*) FILTER (free) OVER game
                - count(*) FILTER (NOT free) OVER up_to / count(*) FILTER (NOT free) OVER game AS gap,
            (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank
        FROM scoped WINDOW game AS (PARTITION BY app_id), up_to AS (PARTITION BY app_id ORDER BY mins)
    )
    SELECT app_id, count(*) FILTER (free) AS n_free, count(*) FILTER (NOT free) AS n_paid,
        median(mins) FILTER (free) AS median_free, median(mins) FILTER (NOT free) AS median_paid,
        max(abs(gap)) AS max_gap,
        (sum(mid_rank) FILTER (free) - n_free * (n_free + 1) / 2) / (n_free * n_paid) AS free_longer
    FROM ranked GROUP BY app_id HAVING n_free > 0 AND n_paid > 0
"""

STORE_SCORE_INFLATION = f"""
    SELECT *, shown_score - paid_score AS inflation_pp,
        rank() OVER (ORDER BY shown_score DESC) AS shown_rank, rank() OVER (ORDER BY paid_score DESC) AS paid_rank
    FROM (
        SELECT app_id, a + b + c + d AS n, a + b AS n_free, 100 * (a + c) / n AS shown_score,
            100 * c / (c + d) AS paid_score
        FROM ({GAME_TABLES}) WHERE c + d > 0
    )
"""
