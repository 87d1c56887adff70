"""Entry points for training models on the live bundles in `data_dir`.

The fitted model is saved to `model_path`, which must not already exist, or to a scratch path by
default. Load it with `PipelineModel.load` and apply it with `classifier.score`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.charts import load_staged_inputs
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.prediction import admission, poor_control
from wardhouse.prediction.classifier import fit_and_score
from wardhouse.sources.scratch import materialize, new_scratch_path


def poor_control_risk_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each CMS122 patient's risk of ending the period in the numerator from pre-period history."""
    examples = materialize(
        poor_control.examples(
            *load_staged_inputs(spark, data_dir, *poor_control.INPUTS), period
        )
    )
    scored = fit_and_score(
        examples,
        list(poor_control.FEATURES),
        "risk",
        model_path or new_scratch_path(spark, "model"),
    )
    return scored.select("patient_id", "split", "label", "risk")


def ed_admission_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = DEFAULT_PERIOD.start,
    model_path: str | None = None,
) -> DataFrame:
    """Train on ED visits before `test_from` and predict the admission probability of every ED visit."""
    examples = materialize(
        admission.build_labeled_examples(
            *load_staged_inputs(spark, data_dir, *admission.INPUTS), test_from
        )
    )
    path = model_path or new_scratch_path(spark, "model")
    scored = fit_and_score(examples, list(admission.FEATURES), "probability", path)
    return scored.select(*admission.VISIT_KEY, "split", "label", "probability")
