"""Binary logistic regression with an elastic-net penalty."""

import json
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.arrays import dot_product
from classmill.functions.labels import predict_at_threshold
from classmill.models.training_set import VECTOR, require_rows
from classmill.operators.curves import curve_summary, threshold_counts
from classmill.runtime import files

MAX_ITERATIONS = 25
PENALTY = 0.3
L1_RATIO = 0.8


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model: weights on the original feature scale and an intercept.

    Fitting records the loss at each iteration, and tuning sets the decision ``threshold`` for predicting 1.
    """

    weights: tuple[float, ...]
    intercept: float
    loss_history: tuple[float, ...] = ()
    threshold: float | None = None

    def margin(self, features: str = "features") -> Column:
        """Return the log-odds of label 1 for an array column."""
        return dot_product(features, self.weights) + self.intercept

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and the ``probability`` of label 1 to rows that have ``features`` or a ``vector``."""
        if "features" not in df.columns:
            df = df.withColumn("features", vector_to_array(VECTOR))
        return df.withColumn("margin", self.margin()).withColumn(
            "probability", F.expr("1 / (1 + exp(-margin))")
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Score rows and add ``predicted_label``: 1 if the probability is at least the threshold (0.5 if untuned)."""
        if self.threshold is None:
            return self.score(df).withColumn(
                "predicted_label", F.expr("int(margin >= 0)")
            )
        predicted = predict_at_threshold(F.col("probability"), self.threshold)
        return self.score(df).withColumn("predicted_label", predicted)

    def tuned(self, df: DataFrame) -> "LogisticModel":
        """Return a copy of the model with the threshold that maximises F1 on the given labelled rows."""
        scores = self.score(df).selectExpr("label", "probability AS score")
        [curve] = curve_summary(threshold_counts(scores)).collect()
        return replace(self, threshold=curve.threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file, which must not already exist."""
        payload = {
            "weights": self.weights,
            "intercept": self.intercept,
            "threshold": self.threshold,
        }
        files.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by ``save``."""
        payload = json.loads(files.read_text(spark, path))
        return cls(
            tuple(payload["weights"]),
            payload["intercept"],
            threshold=payload.get("threshold"),
        )


def fit_logistic(
    train: DataFrame,
    penalty: float = PENALTY,
    l1_ratio: float = L1_RATIO,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Minimise mean log loss + ``penalty * (l1_ratio * sum|v| + (1 - l1_ratio) / 2 * sum(v^2))``.

    ``v`` is a weight times its feature's sample standard deviation, so the penalty is scale-invariant. The intercept
    is not penalised. The first recorded loss is that of the best intercept-only model.
    """
    require_rows(train)
    model = LogisticRegression(
        featuresCol=VECTOR,
        family="binomial",
        maxIter=max_iterations,
        regParam=penalty,
        elasticNetParam=l1_ratio,
    ).fit(train)
    weights = tuple(model.coefficients.toArray().tolist())
    return LogisticModel(
        weights, model.intercept, tuple(model.summary.objectiveHistory)
    )
