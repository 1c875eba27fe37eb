"""DuckDB reference SQL for the breakdown queries."""

from thumbscale.plans.common_sql import (
    CELLS,
    CHI2,
    GAME_BAND_TABLES,
    GAME_TABLES,
    GROUP_RATES,
    REVIEWS,
    difference,
    zero_if_underflow,
    chi2_upper_tail,
    with_band_all,
    with_difference,
    with_chi2_test,
)

STRATA_SUMMARY = f"""
    WITH bands AS (
        SELECT app_id, band, {CELLS}, (a * d - b * c) / nullif((a + b) * (c + d), 0) AS gap,
            (a + c) / (a + b + c + d) AS rate
        FROM {REVIEWS} GROUP BY GROUPING SETS ((app_id, band), (band))
    )
    SELECT app_id, count(gap)::INT AS n_compared, min(gap) > 0 OR max(gap) < 0 AS same_sign,
        first(band ORDER BY abs(gap) DESC, band) FILTER (gap IS NOT NULL) AS largest_band,
        first(band ORDER BY rate DESC, band) AS peak_band,
        list(rate ORDER BY band) IN (list(rate ORDER BY rate), list(rate ORDER BY rate DESC)) AS monotonic
    FROM bands GROUP BY app_id
"""

BIAS_BY_GAME = f"""
    SELECT app_id, app_name, a, b, c, d, diff_pp, chi2, p, coalesce(p < 0.05 / count(p) OVER (), false) AS significant
    FROM ({with_chi2_test(GAME_TABLES)}) LEFT JOIN games USING (app_id)
"""

BIAS_BY_LANGUAGE = with_chi2_test(f"""
    SELECT coalesce(nullif(lower(trim(lang, ' ')), ''), 'unknown') AS lang, band, {CELLS}
    FROM {with_band_all(REVIEWS)} GROUP BY 1, 2
""")

BIAS_BY_MONTH = f"""
    SELECT *, {difference()} AS diff_pp,
        {difference(*(f"sum({cell}) OVER last_year" for cell in "abcd"))} AS trailing_diff_pp,
        {difference(*(f"sum({cell}) OVER so_far" for cell in "abcd"))} AS cumulative_diff_pp
    FROM (
        SELECT date_trunc('month', created_at)::DATE AS month_start, {CELLS}
        FROM {REVIEWS} WHERE created_at IS NOT NULL GROUP BY month_start
    )
    WINDOW so_far AS (ORDER BY month_start),
        last_year AS (ORDER BY month_start RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)
"""

BIAS_BY_LAUNCH_PHASE = with_chi2_test(f"""
    SELECT CASE WHEN age < 0 THEN 'before' WHEN age < 30 THEN 'launch' WHEN age >= 30 THEN 'later'
                ELSE 'unknown' END AS phase,
        {CELLS}, (a + b) / (a + b + c + d) AS free_share
    FROM (SELECT created_at::DATE - release_date AS age, free, rec FROM {REVIEWS} LEFT JOIN games USING (app_id))
    GROUP BY phase
""")

BIAS_BY_GENRE = with_chi2_test(f"""
    SELECT coalesce(listed, 'unknown') AS genre, count(DISTINCT app_id) AS n_games, {CELLS}
    FROM {REVIEWS} LEFT JOIN (
        SELECT DISTINCT * FROM (SELECT app_id, lower(unnest(genres)) AS listed FROM games) WHERE listed IS NOT NULL
    ) USING (app_id)
    GROUP BY genre
""")

STRONGEST_SUBGROUPS = f"""
    WITH subgroups AS (
        SELECT app_id, band, lang, created_year, {CELLS}, {difference()} AS diff_pp, {CHI2} AS chi2
        FROM (SELECT *, year(created_at)::INT AS created_year FROM {REVIEWS})
        GROUP BY CUBE (app_id, band, lang, created_year)
        HAVING bit_count(grouping(app_id, band, lang, created_year)) IN (2, 3)
            AND (lang IS NOT NULL OR grouping(lang) = 1) AND (created_year IS NOT NULL OR grouping(created_year) = 1)
    )
    SELECT (row_number() OVER (
        ORDER BY round(chi2, 6) DESC, app_id NULLS FIRST, band NULLS FIRST, lang NULLS FIRST, created_year NULLS FIRST
    ))::INT AS place, *
    FROM subgroups WHERE chi2 IS NOT NULL QUALIFY place <= 50
"""

ATTRIBUTE_ASSOCIATION = f"""
    WITH attributes AS (
        SELECT unnest(['band', 'app_id', 'lang', 'store_purchase', 'early_access']) AS attribute,
            unnest([band, app_id::VARCHAR, lang, store_purchase, early_access]) AS level, rec, free
        FROM {REVIEWS}
    ),
    targets AS (
        SELECT *, unnest(['recommended', 'received_for_free']) AS target, unnest([rec, free::INT]) AS yes
        FROM attributes
    ),
    levels AS (
        SELECT attribute, target, count(*) AS n, sum(yes) AS observed,
            count(*) * sum(sum(yes)) OVER pair / sum(count(*)) OVER pair AS expected
        FROM targets GROUP BY attribute, target, level WINDOW pair AS (PARTITION BY attribute, target)
    )
    SELECT attribute, target, count(*) AS n_levels, if(count(*) > 1, sum(term), NULL) AS chi2,
        sqrt(chi2 / sum(n)) AS cramers_v
    FROM (
        SELECT *, pow(observed - expected, 2) * (1 / nullif(expected, 0) + 1 / nullif(n - expected, 0)) AS term
        FROM levels
    )
    GROUP BY attribute, target
"""

SIMPSON_REVERSALS = f"""
    SELECT app_id, count(*)::INT AS n_compared, crude_pp, sum(weight * diff_pp) / sum(weight) AS adjusted_pp,
        least(abs(crude_pp), abs(adjusted_pp)) > 1e-9 AND crude_pp * adjusted_pp < 0 AS sign_reversed,
        bool_and(least(abs(crude_pp), abs(diff_pp)) > 1e-9 AND crude_pp * diff_pp < 0) AS every_band_opposed
    FROM (SELECT *, (a + b) * (c + d) / (a + b + c + d) AS weight FROM ({with_difference(GAME_BAND_TABLES)}))
    JOIN (SELECT app_id, {difference()} AS crude_pp FROM ({GAME_TABLES})) USING (app_id)
    WHERE diff_pp IS NOT NULL GROUP BY app_id, crude_pp
"""

_OTHER_GAMES = f"""
    SELECT app_id, a + b + c + d AS n, {", ".join(f"sum({cell}) OVER () - {cell} AS {cell}" for cell in "abcd")}
    FROM ({GAME_TABLES})
"""
LEAVE_ONE_GAME_OUT = f"""
    SELECT app_id, n, diff_pp, chi2, p,
        diff_pp - (SELECT {difference()} FROM (SELECT {CELLS} FROM {REVIEWS})) AS shift_pp
    FROM ({with_chi2_test(_OTHER_GAMES)})
"""

POOLED_ODDS_RATIO = f"""
    WITH strata AS (
        SELECT CASE WHEN app_id IS NULL THEN 'band' WHEN band IS NULL THEN 'game' ELSE 'game_band' END AS control,
            {CELLS}, count(*)::DOUBLE AS n
        FROM {REVIEWS} GROUP BY GROUPING SETS ((band), (app_id), (app_id, band)) HAVING a + b > 0 AND c + d > 0
    ),
    pooled AS (
        SELECT control, count(n) AS n_strata, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
            100 * sum((a * d - b * c) / n) / sum((a + b) * (c + d) / n) AS diff_pp,
            pow(sum((a * d - b * c) / n), 2)
                / nullif(sum((a + b)::DOUBLE * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0) AS chi2
        FROM (SELECT unnest(['band', 'game', 'game_band']) AS control) LEFT JOIN strata USING (control) GROUP BY control
    )
    SELECT * REPLACE ({zero_if_underflow("p")} AS p) FROM (SELECT *, {chi2_upper_tail("chi2")} AS p FROM pooled)
"""

DIFFERENCE_DECOMPOSITION = f"""
    SELECT *, 50 * (share_free + share_paid) * (rate_free - rate_paid) AS within_pp,
        50 * (share_free - share_paid) * (rate_free + rate_paid) AS mix_pp
    FROM (
        SELECT band, (a + b) / sum(a + b) OVER () AS share_free, (c + d) / sum(c + d) OVER () AS share_paid,
            {GROUP_RATES}
        FROM (SELECT band, {CELLS} FROM {REVIEWS} GROUP BY band) WHERE a + b > 0 AND c + d > 0
    )
"""
