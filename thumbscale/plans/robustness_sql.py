"""DuckDB SQL for the robustness queries."""

from thumbscale.plans.common_sql import (
    BAND_TABLES,
    CELLS,
    REVIEWS,
    difference,
    with_band_all,
    with_chi2_test,
)

WITHIN_AUTHOR_DIFFERENCE = f"""
    SELECT count(gap) AS n_authors, count(*) FILTER (gap > 0) AS n_higher, count(*) FILTER (gap < 0) AS n_lower,
        count(*) FILTER (gap = 0) AS n_equal, avg(gap) AS mean_diff_pp, stddev_samp(gap) / sqrt(count(gap)) AS se_pp
    FROM (SELECT {CELLS}, {difference()} AS gap FROM {REVIEWS} WHERE author_id IS NOT NULL GROUP BY author_id)
"""

PLAYTIME_MATCHED_PAIRS = f"""
    WITH reviews AS {REVIEWS},
    paid AS (SELECT app_id, mins, min(seq) AS seq, arg_min(rec, seq) AS rec FROM reviews WHERE NOT free GROUP BY ALL),
    sides AS (
        SELECT own.*, if(below.seq IS NULL OR above.mins - own.mins < own.mins - below.mins, above, below) AS nearest
        FROM (SELECT seq, app_id, mins, rec FROM reviews WHERE free) own
        ASOF LEFT JOIN paid below ON own.app_id = below.app_id AND own.mins >= below.mins
        ASOF LEFT JOIN paid above ON own.app_id = above.app_id AND own.mins <= above.mins
    )
    SELECT seq, app_id, nearest.seq AS match_seq, abs(nearest.mins - mins) AS gap_mins, rec - nearest.rec AS rec_diff
    FROM sides
"""

PLAYTIME_DECILE_BIAS = with_chi2_test(f"""
    SELECT decile::INT AS decile, {CELLS}
    FROM (
        SELECT free, rec, rank() OVER (PARTITION BY app_id ORDER BY mins) - 1 AS n_below,
            1 + 10 * n_below // count(*) OVER (PARTITION BY app_id) AS decile
        FROM {REVIEWS}
    )
    GROUP BY decile
""")

CLUSTERED_DIFFERENCE_ERROR = f"""
    WITH scored AS (
        SELECT *, if(free, 1, -1) * (rec - avg(rec) OVER channel) / count(*) OVER channel AS score
        FROM {REVIEWS} WINDOW channel AS (PARTITION BY free)
    ),
    clusters AS (
        SELECT 'row' AS clustered_by, score FROM scored
        UNION ALL SELECT 'game', sum(score) FROM scored GROUP BY app_id
        UNION ALL SELECT 'author', sum(score) FROM scored GROUP BY author_id, if(author_id IS NULL, seq, NULL)
    ),
    errors AS (
        SELECT clustered_by, count(*) AS n_clusters,
            (SELECT {difference()} FROM (SELECT {CELLS} FROM scored)) AS diff_pp,
            100 * sqrt(sum(score * score)) AS se_pp
        FROM clusters GROUP BY clustered_by
    )
    SELECT *, diff_pp - 1.96 * se_pp AS low_pp, diff_pp + 1.96 * se_pp AS high_pp FROM errors WHERE diff_pp IS NOT NULL
"""

PROXY_FLAG_AGREEMENT = f"""
    WITH counted AS (
        SELECT app_id, {CELLS}, count(*) AS n, (a + d) / n AS agreed,
            ((a + b) * (a + c) + (c + d) * (b + d)) / (n * n) AS by_chance
        FROM (SELECT app_id, free, (NOT bought)::INT AS rec FROM {REVIEWS} WHERE bought IS NOT NULL)
        GROUP BY ROLLUP (app_id) HAVING n > 0
    )
    SELECT app_id, a AS free_key, b AS free_store, c AS paid_key, d AS paid_store,
        a / nullif(a + c, 0) AS key_precision, a / nullif(a + b, 0) AS key_recall,
        (agreed - by_chance) / nullif(1 - by_chance, 0) AS kappa
    FROM counted
"""

UNDERREPORTING_SENSITIVITY = f"""
    SELECT band, disclosed_pct, k * (a + b) AS hidden_free,
        CASE WHEN least(c - k * a, d - k * b) > -1e-6 AND c + d - k * (a + b) > 1e-6
             THEN {difference(c="c - k * a", d="d - k * b")} END AS diff_pp
    FROM (
        SELECT *, 100 / disclosed_pct - 1 AS k
        FROM (SELECT *, unnest([100, 90, 80, 70, 60, 50]) AS disclosed_pct FROM ({BAND_TABLES}))
    )
"""

PURCHASE_EQUIVALENCE_TEST = f"""
    SELECT band, {CELLS}, {difference()} AS diff_pp,
        nullif(100 * sqrt(a * b / nullif(pow(a + b, 3), 0) + c * d / nullif(pow(c + d, 3), 0)), 0) AS se_pp,
        greatest(diff_pp + 1.645 * se_pp, 1.645 * se_pp - diff_pp) AS least_margin_pp, least_margin_pp < 1 AS equivalent
    FROM (SELECT band, NOT bought AS free, rec FROM {with_band_all(REVIEWS)} WHERE bought IS NOT NULL) GROUP BY band
"""

HIDDEN_CONFOUNDER_BOUND = f"""
    SELECT band, a, b, c, d, risk_ratio, away + sqrt(away * (away - 1)) AS e_value,
        CASE WHEN nearest < 1 THEN 1 ELSE nearest + sqrt(nearest * (nearest - 1)) END AS e_value_of_interval
    FROM (
        SELECT *, a * (c + d) / nullif(c * (a + b), 0) AS risk_ratio,
            if(risk_ratio < 1, 1 / nullif(risk_ratio, 0), risk_ratio) AS away,
            away / exp(1.96 * sqrt(b / nullif(a * (a + b), 0) + d / nullif(c * (c + d), 0))) AS nearest
        FROM ({BAND_TABLES})
    )
"""
