import math
import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from tests.builders import frame
from thumbscale.functions import banding, exact, formatting, parsing, statistics
from thumbscale.functions.statistics import get_contingency_table
from thumbscale.session import settings
from thumbscale.spec import HOUR_BANDS, MINUTE_BANDS, PLAYTIME_LABELS, Bands

CELL_SCHEMA = "a bigint, b bigint, c bigint, d bigint"


def evaluate(spark, rows, schema, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in frame(spark, rows, schema).select(expression).collect()]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_measure_accepts_only_finite_decimal_strings(spark, ansi):
    valid = {
        "75.0": 75,
        "+30": 30,
        ".5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "0120": 120,
        " -7 ": -7,
        "1E-2": 0.01,
    }
    invalid = [None, "", " ", "abc", "NaN", "inf", "1e400", "-1e400", "1,250", "12 h"]
    invalid += ["60d", "0x10", "\t5", "5\n", "５", "1e"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, [*valid, *invalid], "text string", parsing.parse_measure("text")
        )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_flags_are_neither_trimmed_nor_case_folded(spark):
    texts = ["True", "False", "true", "FALSE", " True", "1", "", None]
    assert evaluate(spark, texts, "text string", parsing.indicator("text")) == [
        1,
        0,
        *[None] * 6,
    ]


def test_truncate_to_bigint_returns_null_on_overflow(spark):
    numbers = [59.9, -0.5, -1.5, -(2.0**63), 2.0**63, 1e30, None]
    assert evaluate(spark, numbers, "x double", parsing.truncate_to_bigint("x")) == [
        59,
        0,
        -1,
        -(2**63),
        None,
        None,
        None,
    ]
    assert evaluate(spark, [59.9, -0.5, 1e30], "x double", parsing.truncate("x")) == [
        59,
        0,
        1e30,
    ]


def test_band_boundaries_respect_closed_side(spark):
    first, second, third, fourth = PLAYTIME_LABELS
    minutes = [
        -60.0,
        -5.0,
        0.0,
        59.9,
        60.0,
        600.0,
        6000.0,
        1e11,
        math.inf,
        math.nan,
        None,
    ]
    left_closed = evaluate(spark, minutes, "x double", banding.band("x", MINUTE_BANDS))
    right_closed = evaluate(
        spark, minutes, "x double", banding.band(banding.rescale("x"), HOUR_BANDS)
    )
    assert left_closed == [
        None,
        None,
        first,
        first,
        second,
        third,
        fourth,
        fourth,
        None,
        None,
        None,
    ]
    assert right_closed == [
        None,
        first,
        first,
        first,
        first,
        second,
        third,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "arguments",
    [((0, 1), ("a", "b")), ((0, 0), ("a",)), ((0,), ()), ((0, 1), ("a",), "both")],
)
def test_invalid_bands_are_rejected(arguments):
    with pytest.raises(ValueError, match="band"):
        Bands(*arguments)


def test_every_power_of_two_starts_its_own_bin(spark):
    powers = [2.0**exponent for exponent in range(1024)]
    numbers = [0.0, *powers, *(math.nextafter(power, 0) for power in powers), 1.7e308]
    expected = [
        2.0 ** (math.frexp(number)[1] - 1) if number >= 1 else 0 for number in numbers
    ]
    assert (
        evaluate(spark, numbers, "x double", banding.power_of_two_bin("x")) == expected
    )


def test_ratios_round_half_up_exactly(spark):
    pairs = [(k, 20000) for k in range(0, 20001, 7)] + [
        (1, 32),
        (10**13 - 1, 32 * 10**13),
    ]
    rounded = evaluate(
        spark,
        [*pairs, (0, 0)],
        "x bigint, y bigint",
        exact.rounded_ratio(col("x"), col("y"), 4),
    )
    assert rounded == [
        *(
            math.floor(Fraction(x, y) * 10**4 + Fraction(1, 2)) / 10**4
            for x, y in pairs
        ),
        None,
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    n = 10**12
    assert (n - 1) / n == n / (n + 1)
    pairs = [(n - 1, n), (n, n + 1), (3 * n, 3 * n + 3), (1, 1)]
    low, high, tied, one = evaluate(
        spark, pairs, "x bigint, y bigint", exact.fraction_sort_key(col("x"), col("y"))
    )
    assert low < high == tied < one


def test_cross_product_difference_is_exact_beyond_bigint_range(spark):
    n = 10**12
    tables = [
        (n, n + 1, n - 1, n),
        (n + 1, n, n, n - 1),
        (3 * n, n, 6 * n, 2 * n),
        (2, 3, 4, 5),
    ]
    assert evaluate(
        spark,
        tables,
        CELL_SCHEMA,
        exact.cross_product_difference(*get_contingency_table()),
    ) == [1, -1, 0, -2]


def test_chi_square_sf_retains_precision_until_flushed_to_zero(spark):
    points = [
        0.0,
        1e-12,
        *(step / 8 for step in range(1, 100)),
        *map(float, range(13, 1371, 7)),
    ]
    p_values = evaluate(
        spark,
        [*points, 1400.0, 1e12, None],
        "x double",
        statistics.chi_square_sf(col("x")),
    )
    assert p_values[:-3] == pytest.approx(
        [math.erfc(math.sqrt(x / 2)) for x in points], rel=1e-11, abs=0
    )
    assert p_values[-3:] == [0, 0, None]


def test_chi_square_sf_matches_tabulated_critical_values(spark):
    # The 5% critical values of the chi-square distribution, by degrees of freedom.
    critical = [
        (3.841459, 1),
        (5.991465, 2),
        (7.814728, 3),
        (9.487729, 4),
        (11.070498, 5),
        (124.342113, 100),
    ]
    p_value = statistics.chi_square_sf(col("x"), col("degrees"))
    assert evaluate(
        spark, [*critical, (0.0, 3)], "x double, degrees int", p_value
    ) == pytest.approx([0.05] * 6 + [1])


def test_fisher_exact_matches_exact_fractions(spark):
    def compute_p_value(a, b, c, d):
        weights = [
            math.comb(a + c, x) * math.comb(b + d, a + b - x) for x in range(a + b + 1)
        ]
        return sum(weight for weight in weights if weight <= weights[a]) / sum(weights)

    tables = [
        *product(range(5), repeat=4),
        (40, 0, 0, 3000),
        (1, 2, 10**9, 5 * 10**9),
        (0, 9, 700, 20),
    ]
    tables = [
        (a, b, c, d) for a, b, c, d in tables if min(a + b, c + d, a + c, b + d) > 0
    ]
    actual = evaluate(
        spark,
        [*tables, (200, 0, 0, 10**6)],
        CELL_SCHEMA,
        statistics.fisher_exact(*get_contingency_table()),
    )
    assert actual == pytest.approx(
        [*(compute_p_value(*table) for table in tables), 0], rel=1e-10, abs=0
    )


def test_swapping_groups_negates_difference_and_preserves_chi_square(spark):
    rng = random.Random(1)
    tables = [
        tuple(rng.randrange(1, 10 ** rng.randrange(1, 12)) for _ in range(4))
        for _ in range(300)
    ]
    a, b, c, d = table = get_contingency_table()
    chi2 = statistics.chi_square(*table)
    results = array(
        statistics.rate_difference(*table) + statistics.rate_difference(c, d, a, b),
        chi2,
        statistics.chi_square(c, d, a, b),
        statistics.phi(chi2, table.n),
    )
    for difference_sum, statistic, swapped_statistic, phi in evaluate(
        spark, tables, CELL_SCHEMA, results
    ):
        assert difference_sum == 0
        assert statistic == pytest.approx(swapped_statistic)
        assert 0 <= phi <= 1


def test_formatting_rounds_half_away_from_zero(spark):
    x, y = col("x"), col("y")
    ratios = [(5, 1000), (-5, 1000), (-1, 1000), (0, 7), (1, 0)]
    signed = evaluate(
        spark, ratios, "x bigint, y bigint", formatting.format_signed_ratio(x, y, 2)
    )
    assert signed == ["+0.01", "-0.01", "-0.00", "+0.00", None]
    values = [math.nextafter(2.025, 0), 1234.5, 8e9, 0.0, None]
    fixed_point = evaluate(
        spark, values, "x double", formatting.format_fixed_point(x, 2)
    )
    assert fixed_point == ["2.03", "1234.50", "8000000000.00", "0.00", None]
    p_values = evaluate(
        spark,
        [0.0455, 1.0, 5.551e-254, 0.0, None],
        "x double",
        formatting.format_p_value(x),
    )
    assert p_values == ["4.550e-02", "1.000e+00", "5.551e-254", "< 1e-300", None]
