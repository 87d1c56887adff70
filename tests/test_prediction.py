import json

import pytest
from pyspark.ml import PipelineModel

from tests import brute_force
from tests import made_up as m
from tests.comparison import ReferenceSqlRunner, assert_same_rows
from wardhouse.prediction import classifier, queries
from wardhouse.sources.schemas import create_literal_df

PATIENTS_SQL = """
    SELECT DISTINCT patient_id, CASE WHEN patient_id[-1] IN ('0', '1', '2', '3') THEN 'test' ELSE 'train' END AS split,
           in_numerator AS label
    FROM cms122_measure"""
VISITS_SQL = """
    SELECT ed_encounter_id, patient_id, ed_arrival,
           CASE WHEN min(measurement_year) < 2024 THEN 'train' ELSE 'test' END AS split, bool_or(admitted) AS label
    FROM yearly_ed_visits WHERE ed_encounter_id IS NOT NULL AND patient_id <> '' GROUP BY ALL"""
MODELS = {
    "poor control": (queries.poor_control_risk_model, PATIENTS_SQL, "risk", 0.72),
    "admission": (queries.ed_admission_model, VISITS_SQL, "probability", 0.66),
}


def reference_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_auc_meets_threshold(spark, data_root, model):
    job, population_sql, score_col, min_auc = MODELS[model]
    folder = str(data_root / "sf0.1")
    scored_df = job(spark, folder)
    assert_same_rows(
        scored_df.drop(score_col), ReferenceSqlRunner(folder).query(population_sql)
    )
    holdout_pdf = scored_df.where("split = 'test'").toPandas()
    assert len(holdout_pdf) >= 150
    assert reference_roc_auc(holdout_pdf["label"], holdout_pdf[score_col]) >= min_auc


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_rows_get_valid_probabilities(
    spark, awkward_dir, awkward_sql, everything_hot, model
):
    job, population_sql, score_col, _ = MODELS[model]
    scored_df = job(spark, awkward_dir)
    assert_same_rows(scored_df.drop(score_col), awkward_sql.query(population_sql))
    assert all(0 <= row[score_col] <= 1 for row in scored_df.collect())


def write_transformed_copy(target_dir, source_dir, transform):
    """Copy the tables from `source_dir` to `target_dir`, applying `transform` to every resource in `raw_bundles`."""
    bundles = [
        row
        | {
            "raw_bundle": m.document(
                *(
                    transform(resource)
                    for _, resource in brute_force.extract_resources(row)
                )
            )
        }
        for row in m.read_rows(source_dir, "raw_bundles")
    ]
    return m.write_tables(target_dir, source_dir, raw_bundles=bundles)


def test_measurement_year_results_do_not_leak_into_risk_score(
    spark, data_dir, tmp_path
):
    def inflate_holdout_result(resource):
        is_holdout = resource.get("subject", {}).get("reference", "")[-1:] in tuple(
            "0123"
        )
        is_after_cutoff = resource.get("effectiveDateTime", "") >= "2024"
        return (
            resource | {"valueQuantity": {"value": 14}}
            if is_holdout and is_after_cutoff
            else resource
        )

    before, after = (
        queries.poor_control_risk_model(spark, folder).orderBy("patient_id").collect()
        for folder in (
            data_dir,
            write_transformed_copy(tmp_path, data_dir, inflate_holdout_result),
        )
    )
    assert [row.label for row in before] != [row.label for row in after]
    assert [row.risk for row in before] == pytest.approx(
        [row.risk for row in after], abs=2e-6
    )


def test_post_arrival_data_does_not_leak_into_admission_probability(
    spark, data_dir, tmp_path
):
    arrival = "2024-05-01T10:00:00Z"
    discharged_chart = [
        m.patient("quiet"),
        m.encounter("quiet", arrival, "2024-05-01T10:30:00Z", "EMER"),
    ]
    admitted_chart = [
        m.patient("eventful"),
        m.encounter("eventful", arrival, "2024-05-01T20:00:00Z", "EMER"),
        m.encounter("eventful", "2024-05-01T21:00:00Z", "2024-05-09", "IMP"),
        m.condition("eventful", onsetDateTime=arrival),
        m.condition("eventful", onsetDateTime="2020-01-01", recordedDate="2024-05-02"),
    ]
    bundles = [
        *m.read_rows(data_dir, "raw_bundles"),
        m.raw_row(*discharged_chart),
        m.raw_row(*admitted_chart),
    ]
    scored_df = queries.ed_admission_model(
        spark, m.write_tables(tmp_path, data_dir, raw_bundles=bundles)
    )
    predictions = scored_df.where("patient_id IN ('quiet', 'eventful')").collect()
    assert {row.label for row in predictions} == {True, False}
    assert len({row.probability for row in predictions}) == 1


@pytest.mark.parametrize("labels", [[True, True, False], [True, True], [False], []])
def test_saved_model_scores_new_rows(spark, tmp_path, labels):
    rows = [("train", label, json.dumps(label)) for label in labels] + [
        ("test", False, "true")
    ]
    examples_df = create_literal_df(
        spark, rows, "split string, label boolean, code string"
    )
    model_path = str(tmp_path / "model")
    original_score = (
        classifier.fit_and_score(examples_df, ["code"], "p", model_path)
        .where("split = 'test'")
        .first()
        .p
    )
    inference_df = create_literal_df(
        spark, [("true",), ("false",), ("never seen",)], "code string"
    )
    scores = dict(
        classifier.score(PipelineModel.load(model_path), inference_df, "p").collect()
    )
    assert scores["true"] == original_score
    assert len(set(scores.values())) == (3 if len(set(labels)) == 2 else 1)
