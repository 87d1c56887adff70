import math

import pytest

from tests import made_up as m
from wardhouse.population import queries, sketches
from wardhouse.staging import CONDITION


def assert_near_rank(estimate, probability, sorted_values):
    n = len(sorted_values)
    min_rank = math.floor((probability - 0.005) * n)
    max_rank = math.ceil((probability + 0.005) * n) + 1
    assert (
        sorted_values[min(max(min_rank, 1), n) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


@pytest.fixture(
    params=[("data_dir", "sql"), ("awkward_dir", "awkward_sql")],
    ids=["sample", "awkward"],
)
def tables(request):
    return map(request.getfixturevalue, request.param)


def test_ed_time_quantiles_are_within_rank_tolerance(spark, tables):
    folder, reference = tables
    exact = reference.query(
        """SELECT facility_id, admitted, list_sort(list(ed_time_minutes)) AS minutes
           FROM (SELECT *, unnest([coalesce(service_provider_id, '(none)'), '(all)']) AS facility_id FROM ed_visits)
           GROUP BY ALL"""
    )
    groups = {
        (row["facility_id"], row["admitted"]): row["minutes"]
        for row in exact.to_pylist()
    }
    actual = queries.approx_ed_time_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        for estimate, probability in zip(row[3:], (0.5, 0.9, 0.95), strict=True):
            assert_near_rank(estimate, probability, groups[row[:2]])


def test_lab_quantiles_are_within_rank_tolerance(spark, tables):
    folder, reference = tables
    exact = reference.query(
        """SELECT coalesce(observation_code_system, '(none)'), observation_code, coalesce(value_unit, '(none)'),
                  list_sort(list(value_quantity))
           FROM stg_observation WHERE observation_code IS NOT NULL AND value_quantity IS NOT NULL GROUP BY ALL"""
    )
    groups = {
        tuple(key): values for *key, values in map(dict.values, exact.to_pylist())
    }
    actual = queries.approx_lab_quantiles(spark, folder).collect()
    assert sorted(row[:6] for row in actual) == sorted(
        (*key, len(v), v[0], v[-1]) for key, v in groups.items()
    )
    for row in actual:
        for estimate, probability in zip(row[6:], (0.05, 0.5, 0.95), strict=True):
            assert_near_rank(estimate, probability, groups[row[:3]])


def test_approx_patient_counts_are_within_tolerance(spark, tables):
    folder, reference = tables
    exact = reference.query(
        """SELECT model, coalesce(s, '(all)'), coalesce(code, '(all)'), count(*), count(DISTINCT patient_id)
           FROM (SELECT *, coalesce(code_system, '(none)') AS s FROM coded_rows WHERE model <> 'stg_encounter')
           WHERE code IS NOT NULL AND patient_id <> '' GROUP BY GROUPING SETS ((model, s, code), (model))"""
    )
    groups = {
        tuple(key): (n_rows, n_patients)
        for *key, n_rows, n_patients in map(dict.values, exact.to_pylist())
    }
    actual = queries.approx_patients_per_code(spark, folder).collect()
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, n_rows) for key, (n_rows, _) in groups.items()
    )
    assert all(
        row.patient_estimate == pytest.approx(groups[row[:3]][1], rel=0.05)
        for row in actual
    )


def test_sketches_stay_within_error_bounds_for_large_group(spark):
    n_rows = 300_000
    numbers_df = spark.range(n_rows, numPartitions=16).selectExpr(
        "id * 7919 % 300000 AS n", "'s' AS s", "'c' AS c"
    )
    observations_df = numbers_df.selectExpr(
        "s AS observation_code_system",
        "c AS observation_code",
        "'%' AS value_unit",
        "double(n) AS value_quantity",
    )
    for estimate, probability in zip(
        sketches.estimate_lab_quantiles(observations_df).first()[6:],
        (0.05, 0.5, 0.95),
        strict=True,
    ):
        assert_near_rank(estimate, probability, range(n_rows))
    conditions_df = numbers_df.selectExpr(
        "s AS condition_code_system", "c AS condition_code", "string(n) AS patient_id"
    )
    for row in sketches.estimate_patients_per_code(
        {CONDITION: conditions_df}
    ).collect():
        assert row.patient_estimate == pytest.approx(n_rows, rel=0.05)


def test_long_stay_merges_distant_encounters_into_one_episode(spark, tmp_path):
    spans = [
        ("2024-01-01", "2024-01-20", "IMP"),
        ("2024-01-02", "2024-01-02", "EMER"),
        ("2024-01-21", "2024-01-22", "OBSENC"),
        ("2024-01-23T00:00:01Z", "2024-01-24", "EMER"),
        ("2024-02-21", "2024-02-21", "IMP"),
    ]
    folder = m.write_tables(
        tmp_path, raw_bundles=[m.raw_row(*(m.encounter("a", *span) for span in spans))]
    )
    episodes = queries.care_episodes(spark, folder).orderBy("episode_start").collect()
    assert [row[3:] for row in episodes] == [
        (3, True, True),
        (1, False, False),
        (1, True, False),
    ]


def test_cohort_supports_custom_value_set(spark, tmp_path):
    folder = m.write_tables(
        tmp_path,
        raw_bundles=[m.raw_row(m.condition("a", "asthma"), m.condition("b"))],
        ref_value_sets=[*m.VALUE_SETS, m.member("5.5", "asthma")],
    )
    assert [
        (row.patient_id, row.codes)
        for row in queries.diabetic_cohort(spark, folder, "5.5").collect()
    ] == [("a", ["asthma"])]
