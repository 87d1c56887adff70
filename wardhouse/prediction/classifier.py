"""Train, save and apply a logistic regression classifier on a DataFrame of examples."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hash buckets. Feature hashing needs no vocabulary, so unseen codes don't require a refit.
NUM_HASH_FEATURES = 1 << 12
# L2 regularization strength, in units of examples. Numeric features should be roughly unit scale.
PRIOR_STRENGTH = 3.0


def fit(train_df: DataFrame, feature_columns: Sequence[str]) -> PipelineModel:
    """Fit a classifier for the boolean `label` column on materialized examples.

    Falls back to a smoothed constant probability if either class is missing.
    """
    example_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label)"
    ).collect()[0]
    if positive_count in (0, example_count):
        smoothed_rate = (positive_count + 1) / (example_count + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {smoothed_rate!r}D AS _constant FROM __THIS__"
                )
            ]
        )
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(feature_columns),
        outputCol="_features",
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_target",
        probabilityCol="_probabilities",
        regParam=PRIOR_STRENGTH / example_count,
        standardization=False,
        tol=1e-5,
    )
    return PipelineModel(
        [
            hasher,
            regression.fit(
                hasher.transform(train_df.selectExpr("*", "double(label) AS _target"))
            ),
        ]
    )


def score(model: PipelineModel, examples: DataFrame, output_column: str) -> DataFrame:
    """Add the positive-class probability as `output_column`. No label column is required."""
    scored = model.transform(examples)
    probability = (
        F.col("_constant")
        if "_constant" in scored.columns
        else vector_to_array(F.col("_probabilities"))[1]
    )
    # Round for reproducibility: the trailing digits depend on task completion order.
    return scored.select(
        *examples.columns, F.round(probability, 6).alias(output_column)
    )


def fit_and_score(
    examples: DataFrame,
    feature_columns: Sequence[str],
    output_column: str,
    model_path: str,
) -> DataFrame:
    """Fit on the 'train' split, save the model and score all examples. `model_path` must not exist."""
    fit(examples.where("split = 'train'"), feature_columns).save(model_path)
    # Reload the model to drop the training summary, whose Spark session cannot be serialized for tasks.
    return score(PipelineModel.load(model_path), examples, output_column)
