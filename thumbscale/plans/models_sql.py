"""DuckDB SQL for raking, the only model with a fixed number of iterations."""

from thumbscale.plans.common_sql import REVIEWS, with_band_all

_RAKING_STEP_CTES = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (weight * coalesce(
            count(*) FILTER (free) OVER (PARTITION BY {margin}) / nullif(sum(weight) OVER (PARTITION BY {margin}), 0), 1
        ) AS weight)
        FROM step_{step}
    )""" for step, margin in enumerate(["app_id", "lang", "band"] * 10))

RAKED_DIFFERENCE = f"""
    WITH step_0 AS (SELECT app_id, lang, band, free, rec, (NOT free)::DOUBLE AS weight FROM {REVIEWS}), {_RAKING_STEP_CTES}
    SELECT band, count(*) FILTER (free) AS n_free, sum(weight) AS paid_weight, avg(rec) FILTER (free) AS rate_free,
        sum(weight * rec) / nullif(sum(weight), 0) AS rate_paid, 100 * (rate_free - rate_paid) AS diff_pp
    FROM {with_band_all("step_30")} GROUP BY band
"""
