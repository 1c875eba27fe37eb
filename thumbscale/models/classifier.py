"""Logistic regression on categorical review features, shared by the predictive models. Review text is not used."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, log2, when

from thumbscale.functions.columns import column
from thumbscale.functions.parsing import normalize_language_code, parse_flag
from thumbscale.session import checkpoint

log = logging.getLogger(__name__)

# Feature hashing bounds model size regardless of game and language cardinality, and avoids a vocabulary pass.
_N_FEATURES = 2**16

# Precision of each coefficient's normal prior (L2 penalty). Shrinkage is strongest for games with few reviews.
_PRIOR_PRECISION = 3.0

# The solver stops when the relative loss improvement falls below the tolerance. Reaching MAX_PASSES is an error.
_TOLERANCE = 1e-7
MAX_PASSES = 2000

# Each task returns a full gradient on every iteration, so smaller partitions are not worth the overhead.
_MIN_EXAMPLES_PER_TASK = 50_000

# Playtimes of 2**17 minutes (three months of play) or more share one bucket.
_MAX_DOUBLINGS = 17


def build_review_features(*names: str) -> dict[str, Column]:
    """Return the named feature expressions for cleaned reviews, each with low enough cardinality to train on."""

    def log2_bucket(col_name: str) -> Column:
        return when(
            col(col_name) >= 0,
            least(floor(log2(col(col_name) + 1.0)), lit(_MAX_DOUBLINGS)),
        )

    features = {
        "game": col("app_id"),
        "language": normalize_language_code("lang"),
        "band": col("band"),
        "playtime": log2_bucket("mins"),
        "library": log2_bucket("games_owned"),
        "early_access": parse_flag("early_access"),
        "purchase": col("store_purchase"),
        "channel": col("received_for_free"),
    }
    return {name: features[name] for name in names}


@dataclass(frozen=True)
class TraitClassifier:
    """A fitted classifier. Null features and categories unseen in training do not contribute to predictions."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        max_passes: int = MAX_PASSES,
    ) -> TraitClassifier:
        """Fit a binary classifier on all rows, raising an error if it does not converge within ``max_passes``.

        Rows with identical features and labels are aggregated first, and their counts are used as sample weights.
        """
        feature_cols = _to_feature_columns(features)
        counts_df = (
            df.withColumns(feature_cols)
            .groupBy(*feature_cols, label.cast("double").alias("label"))
            .count()
        )
        # One featureless example per class keeps the fit finite when the data has a single class or is empty.
        pseudocounts_df = df.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS count"
        )
        train_df = checkpoint(
            counts_df.unionByName(pseudocounts_df, allowMissingColumns=True)
        )
        n_examples, n_rows = train_df.agg(count("*"), F.sum("count")).first()
        train_df = train_df.coalesce(1 + n_examples // _MIN_EXAMPLES_PER_TASK)
        hasher = FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=_N_FEATURES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / n_rows,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=max_passes,
        )
        pipeline = Pipeline(stages=[hasher, regression]).fit(train_df)
        n_passes = pipeline.stages[-1].summary.totalIterations
        if n_passes >= max_passes:
            raise ArithmeticError(
                f"the classifier did not converge in {max_passes} passes"
            )
        log.info("the classifier converged in %d passes", n_passes)
        return cls(pipeline)

    @classmethod
    def load(cls, path: str) -> TraitClassifier:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)
        log.info("saved the model at %s", path)

    def with_probability(
        self,
        df: DataFrame,
        features: Mapping[str, Column],
        output_col: str,
        bounds: Sequence[float] = (1e-9, 1 - 1e-9),
    ) -> DataFrame:
        """Add the positive-class probability as ``output_col``, clipped to ``bounds``."""
        scored_df = self.pipeline.transform(
            df.withColumns(_to_feature_columns(features))
        )
        probability = greatest(
            least(vector_to_array(col("probability"))[1], lit(bounds[1])),
            lit(bounds[0]),
        )
        return scored_df.select(*map(column, df.columns), probability.alias(output_col))


def _to_feature_columns(features: Mapping[str, Column]) -> dict[str, Column]:
    return {f"trait_{name}": value.cast("string") for name, value in features.items()}
