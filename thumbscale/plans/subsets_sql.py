"""DuckDB SQL for the queries on contiguous subsets."""

from thumbscale.plans.common_sql import (
    CELLS,
    PREFIX_SIZES,
    REVIEWS,
    VALIDATED_ROWS,
    difference,
    with_chi2_test,
)

PREFIX_SUBSET = """
    SELECT row_number() OVER (ORDER BY seq) AS place, seq, review_id, app_id,
        recommended, store_purchase, received_for_free, playtime_at_review
    FROM raw_reviews QUALIFY place <= least(1000000, ceil(count(*) OVER () / 5))
"""

PREFIX_SENSITIVITY = f"""
    WITH numbered AS (SELECT row_number() OVER (ORDER BY seq) AS place, status, free, rec FROM {VALIDATED_ROWS}),
    sizes AS (
        SELECT unnest(list_append(list_filter({PREFIX_SIZES}, lambda size: size < n), n)) AS prefix_rows, n
        FROM (SELECT count(*) AS n FROM numbered)
    ),
    prefixes AS (
        SELECT prefix_rows, prefix_rows = n AS is_full, {CELLS}, {difference()} AS diff_pp
        FROM sizes LEFT JOIN (FROM numbered WHERE status = 'kept') ON place <= prefix_rows GROUP BY prefix_rows, n
    )
    SELECT *, diff_pp * (SELECT diff_pp FROM prefixes WHERE is_full) < 0 AS sign_reversed FROM prefixes
"""

SIGN_SETTLING_POINT = f"""
    WITH running AS (
        SELECT seq, row_number() OVER so_far AS place, coalesce(sign(
            sum(rec) FILTER (free) OVER so_far * count(*) FILTER (NOT free) OVER so_far
            - sum(rec) FILTER (NOT free) OVER so_far * count(*) FILTER (free) OVER so_far), 0)::INT AS direction
        FROM {REVIEWS} WINDOW so_far AS (ORDER BY seq)
    ),
    compared AS (
        SELECT *, lag(direction) OVER (ORDER BY seq) AS previous,
            first(direction) OVER (ORDER BY seq DESC) AS final_sign
        FROM running
    ),
    summary AS (
        SELECT count(*) AS n, final_sign, coalesce(max(place) FILTER (direction <> final_sign), 0) + 1 AS settled_place,
            count(*) FILTER (direction <> final_sign) AS n_different,
            count(*) FILTER (direction <> previous) AS n_changes
        FROM compared GROUP BY final_sign
    )
    SELECT n, final_sign, settled_place, seq AS settled_seq, n_different, n_changes
    FROM summary JOIN running ON place = settled_place
"""

BLOCK_SENSITIVITY = with_chi2_test(f"""
    SELECT block_no::INT AS block_no, min(seq) AS first_seq, max(seq) AS last_seq, {CELLS}
    FROM (SELECT *, 1 + 50 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () AS block_no FROM {REVIEWS})
    GROUP BY block_no
""")
