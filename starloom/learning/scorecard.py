"""Logistic regression scorecard over numeric features and weight-of-evidence (WoE) encoded bins.

Training data is scanned once and aggregated into counts per combination of feature values. The
regression iterates over those counts only. WoE values stay in a DataFrame, so there is no limit on
the number of bins.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.runtime import materialize

# Pseudo-count added to each bin at the base rate, which shrinks the WoE of rare bins toward 0.
PRIOR_ROWS = 20
MAX_ITERATIONS = 30
TOLERANCE = 1e-4

_LABEL_COUNT_EXPRS = (
    "nvl(sum(count * label), 0) AS positives",
    "nvl(sum(count), 0) AS total",
)


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard model.

    Attributes:
        means: Training mean of each numeric feature, used to impute nulls.
        evidence: WoE (log-odds shift) of each bin, keyed by `<column>:<value>`.
        weights: One coefficient per numeric feature, followed by one per column in `bins`.
    """

    intercept: float
    means: Mapping[str, float] = field(default_factory=dict)
    bins: Sequence[str] = ()
    evidence: DataFrame | None = None
    weights: Sequence[float] = ()

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 as `output_col`. Unseen bins get a WoE of 0."""
        encoded_df, features = self.inputs(df)
        terms = (
            value * weight for value, weight in zip(features, self.weights, strict=True)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return encoded_df.select(*df.columns, probability.alias(output_col))

    def inputs(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return `df` joined with its WoE values, and the regression's feature expressions."""
        features = [F.nvl(name, F.lit(mean)) for name, mean in self.means.items()]
        for name in self.bins:
            keyed_df = df.withColumn("_bin", F.concat(F.lit(f"{name}:"), name))
            df = lookup_join(
                keyed_df, self.evidence.toDF("_bin", f"_{name}_evidence"), ["_bin"]
            )
            features.append(F.nvl(f"_{name}_evidence", F.lit(0.0)))
        return df, features


def fit_scorecard(
    train_df: DataFrame, bins: Sequence[str], measures: Sequence[str]
) -> Scorecard:
    """Fit a scorecard that predicts the binary (0 or 1) `label` column.

    If the training data has fewer than two classes, every score is the smoothed positive rate.

    Args:
        bins: Categorical feature columns containing non-null strings.
        measures: Finite, coarsely rounded numeric columns. Nulls are imputed with the training mean.
    """
    counts_df = materialize(train_df.groupBy(*bins, *measures, "label").count())
    mean_exprs = (
        f"nvl(sum(count * {m}) / sum(IF({m} IS NULL, NULL, count)), 0d)"
        for m in measures
    )
    positives, total, *means = counts_df.selectExpr(
        *_LABEL_COUNT_EXPRS, *mean_exprs
    ).first()
    base_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return Scorecard(_log_odds(base_rate))

    woe_df = _compute_weights_of_evidence(counts_df, bins, base_rate) if bins else None
    scorecard = Scorecard(0.0, dict(zip(measures, means, strict=True)), bins, woe_df)
    encoded_df, features = scorecard.inputs(counts_df)
    regression = LogisticRegression(
        weightCol="count", regParam=1 / total, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = regression.fit(
        encoded_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    return replace(
        scorecard,
        intercept=model.intercept,
        weights=model.coefficients.toArray().tolist(),
    )


def _compute_weights_of_evidence(
    counts_df: DataFrame, bins: Sequence[str], base_rate: float
) -> DataFrame:
    positives = F.col("positives") + PRIOR_ROWS * base_rate
    negatives = F.col("total") + PRIOR_ROWS - positives
    return materialize(
        counts_df.unpivot(["label", "count"], list(bins), "feature", "value")
        .groupBy(F.concat_ws(":", "feature", "value").alias("bin"))
        .agg(*map(F.expr, _LABEL_COUNT_EXPRS))
        .select(
            "bin",
            (F.log(positives / negatives) - _log_odds(base_rate)).alias("evidence"),
        )
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
