"""Classify documents by perplexity under a model trained on trusted text, following Wenzek et al. (2020), "CCNet"."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, exp, lit, log, when

from thumbscale.functions.columns import column
from thumbscale.llm.frames import get_unique_column_name
from thumbscale.llm.kneser_ney import LanguageModel
from thumbscale.llm.perplexity import DEFAULT_PASSES, with_perplexity
from thumbscale.operators.lookup import join_group_values
from thumbscale.session import broadcast_if_small, materialize_as_parquet

KEEP_FRACTION = 0.9

# Quantiles are computed over all documents, using log-scale perplexity buckets that are 0.1% wide.
_STEPS_PER_NAT = 1000


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the documents that have a row in ``labels`` where ``quality`` is 1 and ``toxic`` is not 1."""
    trusted_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select(column(id_col))
    return docs.join(broadcast_if_small(trusted_ids), id_col, "left_semi")


def classify_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    keep_fraction: float = KEEP_FRACTION,
    passes: int = DEFAULT_PASSES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``perplexity``, its per-language ``keep_fraction`` quantile as ``max_perplexity``, and a ``kept`` flag.

    The threshold is rounded up by at most 0.1%, and ties are kept. Rows with a null language form their own group.
    Null or empty texts have a null perplexity, are excluded from the quantile and are not kept. Duplicate rows each
    count towards the quantile. Added columns replace existing columns of the same name.
    """
    lang_key = get_unique_column_name(docs, "language")
    size_col = get_unique_column_name(docs, "size")
    scored_df = with_perplexity(docs.drop("max_perplexity"), model, passes, text_col)
    scored_df = scored_df.withColumn(lang_key, column(lang_col).cast("string"))
    bucket = ceil(log("perplexity") * _STEPS_PER_NAT)

    histogram_df = scored_df.groupBy(lang_key, bucket.alias("step")).agg(
        count("*").alias(size_col), count("perplexity").alias("n")
    )
    lang_window = Window.partitionBy(lang_key)
    reaches_quantile = F.sum("n").over(
        lang_window.orderBy("step")
    ) >= keep_fraction * F.sum("n").over(lang_window)
    thresholds_df = (
        histogram_df.withColumn("step", when(reaches_quantile, col("step")))
        .groupBy(lang_key)
        .agg(
            F.sum(size_col).alias(size_col),
            exp(F.min("step") / _STEPS_PER_NAT).alias("max_perplexity"),
        )
    )
    joined_df = join_group_values(
        scored_df,
        materialize_as_parquet(thresholds_df, "perplexity-limits"),
        [lang_key],
        size_col,
    ).drop(lang_key, size_col)
    return joined_df.withColumn(
        "kept",
        coalesce(exp(bucket / _STEPS_PER_NAT) <= col("max_perplexity"), lit(False)),
    )
