"""Binary classification with distributed logistic regression from MLlib."""

import logging

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, concat_ws, lit

from hayari.workspace import materialize_with_metrics, create_scratch_folder

log = logging.getLogger(__name__)

# Feature hashing keeps the model size independent of the vocabulary.
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 100
REGULARIZATION = 0.0001


def clues(**features: Column | str | tuple[Column | str, ...]) -> Column:
    """Build the `clues` column: one `name|value` feature per argument. Tuples are crossed."""
    feature_cols = {
        name: value if isinstance(value, tuple) else (value,)
        for name, value in features.items()
    }
    feature_strings = [
        concat_ws("|", lit(name), *values) for name, values in feature_cols.items()
    ]
    return array(*feature_strings).alias("clues")


def build_feature_hasher() -> Transformer:
    """Return a transformer that hashes the `clues` column into the `features` vector."""
    return HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


class Classifier:
    """Binary classifier trained on examples with a boolean `label` and a `weight`.

    `encoder` builds the `features` vector from the other columns. If all examples have the same
    label, that label is always predicted. With no examples, the prediction is always false.

    Use `standardize` for numeric features on different scales. Avoid it for categorical features,
    as rare ones would escape regularization and dominate the common ones.
    """

    def __init__(
        self, examples: DataFrame, encoder: Transformer, standardize: bool = False
    ):
        encoded, metrics = materialize_with_metrics(
            encoder.transform(examples).selectExpr(
                "features", "double(label) as label", "weight"
            ),
            rate=avg("label"),
        )
        self._encoder = encoder
        self._rate = metrics["rate"] or 0.0
        self._model = None
        if 0 < self._rate < 1:
            regression = LogisticRegression(
                weightCol="weight",
                regParam=REGULARIZATION,
                standardization=standardize,
                maxIter=MAX_ITERATIONS,
                tol=1e-3,
            )
            model = regression.fit(encoded)
            if model.summary.totalIterations >= MAX_ITERATIONS:
                log.warning(
                    "The classifier has not converged in %d passes", MAX_ITERATIONS
                )
            self._model = _make_serializable(model, examples.sparkSession)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the `probability` that each row's label is true."""
        if self._model is None:
            return df.withColumn("probability", lit(self._rate))
        scored = self._model.transform(self._encoder.transform(df))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )


def _make_serializable(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its session reference, which cannot be sent to tasks."""
    path = f"{create_scratch_folder(spark).path}/model"
    model.save(path)
    return LogisticRegressionModel.load(path)
