"""DuckDB SQL for the significance queries."""

from thumbscale.plans.common_sql import (
    BAND_TABLES,
    CELLS,
    CHI2,
    FLAG_VALUES,
    GAME_BAND_TABLES,
    GROUP_RATES,
    REVIEWS,
    difference,
    zero_if_underflow,
    chi2_upper_tail,
    with_band_all,
    with_significance,
    with_chi2_test,
)

_ORDER_LINES = """(
    SELECT (l_returnflag = 'R')::INT AS rec, l_discount > 0 AS free,
        CASE WHEN l_quantity < 10 THEN '1_under10' WHEN l_quantity < 25 THEN '2_10to25' ELSE '3_from25' END AS band
    FROM lineitem WHERE l_returnflag IS NOT NULL AND isfinite(l_discount) AND isfinite(l_quantity) AND l_quantity >= 0
)"""
_STUDY_BAND_TABLES = f"""
    SELECT study_id, band,
        sum(if(received_for_free = 'True', positive, 0))::BIGINT AS a,
        sum(if(received_for_free = 'True', total - positive, 0))::BIGINT AS b,
        sum(if(received_for_free = 'False', positive, 0))::BIGINT AS c,
        sum(if(received_for_free = 'False', total - positive, 0))::BIGINT AS d
    FROM study_counts
    WHERE band IN ('1_under1h', '2_1to10h', '3_10to100h', '4_over100h') AND received_for_free IN {FLAG_VALUES}
        AND positive BETWEEN 0 AND total
    GROUP BY study_id, band
"""
_LABELLED_TABLES = f"""
    SELECT study_id, label, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d
    FROM (SELECT *, unnest([band, 'AGGREGATE']) AS label FROM ({_STUDY_BAND_TABLES})) GROUP BY study_id, label
"""


def _format_fixed_point(unscaled: str, scale: int) -> str:
    """Build a SQL expression that formats an unscaled integer as a string with ``scale`` decimal places."""
    return f"(({unscaled}) // {10**scale}) || '.' || lpad((({unscaled}) % {10**scale})::VARCHAR, {scale}, '0')"


def _format_ratio(numerator: str, denominator: str, scale: int) -> str:
    return _format_fixed_point(
        f"(2 * {10**scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)",
        scale,
    )


def _format_double(value: str, scale: int) -> str:
    return _format_fixed_point(
        f"floor({value} * {10**scale} + 0.5 + 1e-9)::HUGEINT", scale
    )


BIAS_TEST_BY_BAND = with_significance(f"SELECT *, {GROUP_RATES} FROM ({BAND_TABLES})")
BIAS_TEST_OVERALL = with_significance(f"SELECT {CELLS}, {GROUP_RATES} FROM {REVIEWS}")
BIAS_TEST_ANY_TABLE = with_significance(
    f"SELECT band, {CELLS} FROM {with_band_all(_ORDER_LINES)} GROUP BY band"
)

BIAS_TEST_PURCHASE = with_significance(f"""
    SELECT {CELLS}, a / nullif(a + b, 0) AS rate_key, c / nullif(c + d, 0) AS rate_store
    FROM (SELECT NOT bought AS free, rec FROM {REVIEWS})
""")

PLAYTIME_TREND_TEST = f"""
    WITH scored AS (
        SELECT *, band[1]::INT AS step,
            avg(rec) OVER (PARTITION BY app_id, band) AS band_rate
        FROM (SELECT unnest([app_id, NULL]) AS app_id, band, rec FROM {REVIEWS})
    ),
    games AS (
        SELECT app_id, count(DISTINCT step)::INT AS n_bands,
            if(n_bands > 1, 100 * regr_slope(rec, step), NULL) AS slope_pp,
            if(n_bands > 1, count(*) * var_pop(band_rate) / nullif(var_pop(rec), 0), NULL) AS chi2,
            count(*) * pow(covar_pop(rec, step), 2) / nullif(var_pop(rec) * var_pop(step), 0) AS trend_chi2,
            if(n_bands > 2, abs(chi2 - trend_chi2), NULL) AS bend_chi2
        FROM scored GROUP BY app_id
    )
    SELECT *, {chi2_upper_tail("trend_chi2")} AS trend_p,
        if(bend_chi2 < 1e-9, 1, if(n_bands = 4, exp(-bend_chi2 / 2), {chi2_upper_tail("bend_chi2")})) AS bend_p
    FROM games
"""

CONTINGENCY_2X2 = f"""
    SELECT *, a + b AS n_free, c + d AS n_paid, a + c AS n_pos, b + d AS n_neg, a + b + c + d AS n,
        n_free * n_pos / n AS expected_a, n_free * n_neg / n AS expected_b,
        n_paid * n_pos / n AS expected_c, n_paid * n_neg / n AS expected_d
    FROM ({GAME_BAND_TABLES})
"""

CHI_SQUARE = f"SELECT *, {CHI2} AS chi2 FROM ({GAME_BAND_TABLES})"
CHI_SQUARE_P_VALUE = (
    f"SELECT app_id, band, chi2, p FROM ({with_chi2_test(GAME_BAND_TABLES)})"
)
PHI_EFFECT_SIZE = f"SELECT app_id, band, a + b + c + d AS n, sqrt({CHI2} / n) AS phi FROM ({GAME_BAND_TABLES})"
RATE_DIFFERENCE = f"SELECT app_id, band, {GROUP_RATES}, {difference()} AS diff_pp FROM ({GAME_BAND_TABLES})"

THIN_STRATA_EXACT_TEST = f"""
    WITH strata AS (
        SELECT app_id, band, date_trunc('month', created_at)::DATE AS month_start, {CELLS},
            a + b AS n_free, a + c AS n_pos, a + b + c + d AS n
        FROM {REVIEWS} WHERE created_at IS NOT NULL GROUP BY app_id, band, month_start
    ),
    alternatives AS (
        SELECT *, unnest(range(greatest(0, n_free + n_pos - n), least(n_free, n_pos) + 1)) AS x
        FROM strata WHERE least(n_free, n - n_free) * least(n_pos, n - n_pos) BETWEEN 1 AND 5 * n - 1
    ),
    chances AS (
        SELECT *, exp(lgamma(n_free + 1) + lgamma(n - n_free + 1) + lgamma(n_pos + 1) + lgamma(n - n_pos + 1)
            - lgamma(n + 1) - lgamma(x + 1) - lgamma(n_free - x + 1) - lgamma(n_pos - x + 1)
            - lgamma(n - n_free - n_pos + x + 1)) AS chance
        FROM alternatives
        QUALIFY chance <= 1.0000001 * max(if(x = a, chance, 0)) OVER (PARTITION BY app_id, band, month_start)
    )
    SELECT app_id, band, month_start, a, b, c, d, {zero_if_underflow("least(sum(chance), 1)")} AS p
    FROM chances GROUP BY app_id, band, month_start, a, b, c, d
"""

BIAS_REPORT = f"""
    SELECT study_id, label, a::BIGINT AS free_pos, (a + b)::BIGINT AS free_n,
        c::BIGINT AS paid_pos, (c + d)::BIGINT AS paid_n,
        {_format_ratio("a", "(a + b)", 4)} AS free_rate, {_format_ratio("c", "(c + d)", 4)} AS paid_rate,
        if(a * d < b * c, '-', '+') || {_format_ratio("100 * abs(a * d - b * c)", "(a + b) * (c + d)", 2)} AS diff_pp,
        {_format_double("chi2", 2)} AS chi2, if(p = 0, '< 1e-300', printf('%.3e', p)) AS p,
        {_format_double("phi", 5)} AS phi
    FROM ({with_significance(_LABELLED_TABLES)})
"""

COUNTED_STRATA_TESTS = f"""
    SELECT * EXCLUDE (adjusted), min(adjusted) OVER (ORDER BY p DESC NULLS FIRST) AS q
    FROM (
        SELECT *, count(p) OVER () * p / row_number() OVER (ORDER BY p NULLS LAST) AS adjusted
        FROM ({with_chi2_test(_STUDY_BAND_TABLES)})
    )
"""

EFFECT_HOMOGENEITY = f"""
    WITH bands AS (
        SELECT study_id, ln(a + 0.5) + ln(d + 0.5) - ln(b + 0.5) - ln(c + 0.5) AS y,
            1 / (1 / (a + 0.5) + 1 / (b + 0.5) + 1 / (c + 0.5) + 1 / (d + 0.5)) AS w
        FROM ({_STUDY_BAND_TABLES}) WHERE a + b > 0 AND c + d > 0
    ),
    means AS (SELECT study_id, count(*)::INT AS n_bands, sum(w * y) / sum(w) AS m FROM bands GROUP BY study_id),
    studies AS (
        SELECT study_id, n_bands, exp(m) AS odds_ratio,
            if(sum(w * pow(y - m, 2)) < 1e-9, 0, sum(w * pow(y - m, 2))) AS chi2
        FROM bands JOIN means USING (study_id) WHERE n_bands > 1 GROUP BY study_id, n_bands, m
    ),
    tails AS (
        SELECT *, if(n_bands = 3, exp(-chi2 / 2), {chi2_upper_tail("chi2")})
            + if(n_bands = 4, sqrt(2 * chi2 / pi()) * exp(-chi2 / 2), 0) AS p
        FROM studies
    )
    SELECT * REPLACE ({zero_if_underflow("p")} AS p) FROM tails
"""
