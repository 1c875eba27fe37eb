"""Building blocks of the DuckDB statements. They favour the textbook formula and share no code with the queries."""

FLAG_VALUES = "('True', 'False')"
_NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
PREFIX_SIZES = (
    "[100, 500, 1000, 5000, 10000, 50000, 100000, 500000, 1000000, 5000000, 10000000]"
)

CELLS = """
    count(*) FILTER (free AND rec = 1) AS a, count(*) FILTER (free AND rec = 0) AS b,
    count(*) FILTER (NOT free AND rec = 1) AS c, count(*) FILTER (NOT free AND rec = 0) AS d
"""
COUNTS = "count(*) AS n, sum(rec)::BIGINT AS pos"
RATE = "((20000 * pos + n) // nullif(2 * n, 0)) / 10000 AS rate"
GROUP_RATES = "a / nullif(a + b, 0) AS rate_free, c / nullif(c + d, 0) AS rate_paid"
CHI2 = """
    (a + b + c + d) * pow((a::HUGEINT * d - b::HUGEINT * c)::DOUBLE, 2)
    / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0)
"""


def difference(a: str = "a", b: str = "b", c: str = "c", d: str = "d") -> str:
    return f"100 * (({a}) / nullif({a} + {b}, 0) - ({c}) / nullif({c} + {d}, 0))"


def chi2_upper_tail(x: str) -> str:
    """erfc(sqrt(x / 2)), from Craig's integral by the midpoint rule, or near zero from its Maclaurin series."""
    return f"""
        CASE WHEN {x} < 1 THEN 1 - sqrt(2 * {x} / pi()) * list_sum(
            list_transform(range(18), lambda k: pow(-{x} / 2, k) / gamma(k + 1) / (2 * k + 1)))
        ELSE list_avg(list_transform(range(400), lambda k: exp(-{x} / 2 / pow(sin((k + 0.5) * pi() / 800), 2)))) END
    """


def zero_if_underflow(p: str) -> str:
    return f"CASE WHEN {p} < 1e-300 THEN 0 ELSE {p} END"


def with_difference(tables: str) -> str:
    return f"SELECT *, {difference()} AS diff_pp FROM ({tables})"


def with_chi2_test(tables: str) -> str:
    return f"""
        SELECT * REPLACE ({zero_if_underflow("p")} AS p)
        FROM (SELECT *, {chi2_upper_tail("chi2")} AS p FROM (SELECT *, {CHI2} AS chi2 FROM ({with_difference(tables)})))
    """


def with_significance(tables: str) -> str:
    return f"SELECT *, sqrt(chi2 / (a + b + c + d)) AS phi, p < 0.05 AS reject FROM ({with_chi2_test(tables)})"


def band(minutes: str) -> str:
    return f"""
        CASE WHEN {minutes} >= 6000 THEN '4_over100h' WHEN {minutes} >= 600 THEN '3_10to100h'
             WHEN {minutes} >= 60 THEN '2_1to10h' WHEN {minutes} >= 0 THEN '1_under1h' END
    """


def number(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def validated(source: str) -> str:
    """All rows and columns of the source, with ``rec``, ``free``, ``bought``, ``mins``, ``band`` and ``status``."""
    return f"""(
        SELECT *, {band("mins")} AS band,
            CASE WHEN rec IS NULL THEN 'bad_outcome' WHEN free IS NULL THEN 'bad_exposure'
                 WHEN mins IS NULL THEN 'bad_measure' WHEN mins < 0 THEN 'negative_measure' ELSE 'kept' END AS status
        FROM (
            SELECT *,
                CASE recommended WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS rec,
                CASE received_for_free WHEN 'True' THEN true WHEN 'False' THEN false END AS free,
                CASE store_purchase WHEN 'True' THEN true WHEN 'False' THEN false END AS bought,
                {number("playtime_at_review")} AS mins
            FROM {source}
        )
    )"""


def clean(source: str) -> str:
    return f"(SELECT * FROM {validated(source)} WHERE status = 'kept')"


def with_band_all(source: str) -> str:
    """Every row under its own band and once more under ``all``."""
    return f"(SELECT * REPLACE (unnest([band, 'all']) AS band) FROM {source})"


VALIDATED_ROWS = validated("raw_reviews")
REVIEWS = clean("raw_reviews")
BAND_TABLES = f"SELECT band, {CELLS} FROM {with_band_all(REVIEWS)} GROUP BY band"
GAME_TABLES = f"SELECT app_id, {CELLS} FROM {REVIEWS} GROUP BY app_id"
GAME_BAND_TABLES = f"SELECT app_id, band, {CELLS} FROM {REVIEWS} GROUP BY app_id, band"
