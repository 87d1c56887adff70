from random import Random

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import assert_same_rows, records
from wardhouse.incremental import queries
from wardhouse.incremental.measure import MeasureTable
from wardhouse.incremental.observations import ObservationTable
from wardhouse.measures.period import DEFAULT_PERIOD
from wardhouse.sources.tables import open_tables
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import OBSERVATION
from wardhouse.terminology.value_sets import Terminology

STATE_COLUMNS = ("numerator_reason", "hba1c_value", "hba1c_date")


def batch(spark, *rows):
    return spark.createDataFrame(m.arrow_table("raw_bundles", list(rows)))


def test_observation_merges_are_resumable_and_idempotent(spark, warehouse):
    first = m.raw_row(
        m.patient("a"), m.hba1c("a", 7, id="withdrawn"), m.hba1c("a", 8, id="kept")
    )
    second = m.raw_row(
        m.patient("a"), m.hba1c("a", 8.5, id="kept"), loaded="2025-02-01"
    )
    late = m.raw_row(m.patient("a"), m.hba1c("a", 1, id="stale"), loaded="2024-12-01")
    ObservationTable(warehouse).merge(1, batch(spark, first))

    resumed_table = ObservationTable(Warehouse(spark, warehouse.root, max_parts=1))
    for batch_id, rows in [
        (1, [first]),
        (2, [second]),
        (2, [second]),
        (3, [late, first, second]),
    ]:
        resumed_table.merge(batch_id, batch(spark, *rows))
    assert [
        (row.observation_id, row.value_quantity)
        for row in resumed_table.read().collect()
    ] == [("kept", 8.5)]
    assert set(OBSERVATION.columns) < set(resumed_table.read().columns)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_incremental_refresh_matches_diff_of_two_full_builds(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    bundles = m.read_rows(folder, "raw_bundles")
    initial_bundles = [
        row for row in bundles if row["datetime_loaded"] < m.at("2025-03-01")
    ]
    old_state, new_state = (
        {
            row["patient_id"]: row
            for row in brute_force.expected_measure_state(
                tmp_path / name, folder, rows
            ).to_pylist()
        }
        for name, rows in (("old", initial_bundles), ("new", bundles))
    )
    expected = {
        patient_id: {
            "patient_id": patient_id,
            "change": (
                "insert"
                if patient_id not in old_state
                else "delete" if patient_id not in new_state else "update"
            ),
            **{
                f"old_{column}": old_state.get(patient_id, {}).get(column)
                for column in STATE_COLUMNS
            },
            **{
                f"new_{column}": new_state.get(patient_id, {}).get(column)
                for column in STATE_COLUMNS
            },
        }
        for patient_id in old_state | new_state
        if old_state.get(patient_id) != new_state.get(patient_id)
    }
    actual = records(queries.incremental_cms122_refresh(spark, folder))
    assert len(actual) == len(expected) > 0
    assert {row["patient_id"]: row for row in actual} == expected


def test_out_of_order_merges_match_full_build(
    spark, awkward_dir, warehouse, tmp_path, everything_hot
):
    bundles = m.read_rows(awkward_dir, "raw_bundles")
    Random(9).shuffle(bundles)
    warehouse.max_parts = 2
    table = MeasureTable(
        warehouse, Terminology.of(open_tables(spark, awkward_dir)), DEFAULT_PERIOD
    )
    for start in range(3):
        table.merge(batch(spark, *bundles[start::3]))
    row_counts = {name: warehouse.read(name).count() for name in warehouse.tables()}
    assert table.merge(batch(spark, *bundles[::3])).isEmpty()
    assert {
        name: warehouse.read(name).count() for name in warehouse.tables()
    } == row_counts
    assert_same_rows(
        table.read(),
        brute_force.expected_measure_state(tmp_path / "full", awkward_dir, bundles),
    )


def test_superseding_a_bundle_retracts_its_results_for_other_patients(
    spark, empty_dir, warehouse
):
    table = MeasureTable(
        warehouse, Terminology.of(open_tables(spark, empty_dir)), DEFAULT_PERIOD
    )
    table.merge(
        batch(
            spark,
            m.raw_row(*m.eligible("a")),
            m.raw_row(m.patient("b"), m.hba1c("a", 7)),
        )
    )
    (change,) = table.merge(
        batch(spark, m.raw_row(m.patient("b"), loaded="2025-02-01"))
    ).collect()
    assert (change.patient_id, change.old_hba1c_value, change.new_numerator_reason) == (
        "a",
        7,
        "NO_RESULT",
    )
