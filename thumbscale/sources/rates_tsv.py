"""Read and write rates per channel and band as headerless TSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thumbscale.functions.formatting import format_ratio
from thumbscale.functions.parsing import format_flag
from thumbscale.operators.rates import RATE_PLACES

SCHEMA = (
    "received_for_free string, band string, positive bigint, total bigint, rate string"
)


def write_rates(counts: DataFrame, output_dir: str) -> None:
    """Write ``pos``, ``n`` and their ratio to a new directory, sorted by channel and then band."""
    rate = format_ratio(col("pos"), col("n"), RATE_PLACES)
    rates_df = counts.select(
        format_flag("received_for_free").alias("channel"),
        "band",
        "pos",
        "n",
        rate.alias("rate"),
    )
    # There are only two rows per band, so write a single file.
    rates_df.repartition(1).sortWithinPartitions("channel", "band").write.csv(
        output_dir, sep="\t"
    )


def read_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.csv(input_dir, SCHEMA, sep="\t")
