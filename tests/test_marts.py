import json
from collections import defaultdict
from itertools import pairwise

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import records
from wardhouse.marts import queries


def expected_differences(folder):
    versions_by_patient = defaultdict(dict)
    for row in sorted(
        m.read_rows(folder, "raw_bundles"), key=lambda row: row["raw_bundle_id"]
    ):
        keyed_resources = [
            ((r.get("resourceType"), r.get("id")), r)
            for _, r in reversed(brute_force.extract_resources(row))
        ]
        for patient_id in brute_force.patient_ids(row):
            versions_by_patient[patient_id][row["datetime_loaded"]] = row[
                "raw_bundle_id"
            ], {k: r for k, r in keyed_resources if None not in k}
    for patient_id, versions in versions_by_patient.items():
        for (_, (old_id, old)), (loaded_at, (new_id, new)) in pairwise(
            sorted(versions.items())
        ):
            is_equal = [old[key] == new[key] for key in old if key in new]
            counts = (
                len(new) - len(is_equal),
                len(old) - len(is_equal),
                is_equal.count(False),
                is_equal.count(True),
            )
            yield (patient_id, new_id, loaded_at, old_id, *counts)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_bundle_version_diff_matches_brute_force(spark, request, hot_and_cold, folder):
    folder = request.getfixturevalue(folder)
    actual = [
        tuple(row.values())
        for row in records(queries.bundle_version_diff(spark, folder))
    ]
    assert sorted(actual) == sorted(expected_differences(folder))


def test_bundle_version_diff_ignores_key_order_and_escaping_but_not_array_order(
    spark, tmp_path
):
    patient = m.patient("a", name=[{"family": "Zoë/Q"}])
    before = [patient, m.condition("a", "x", "y", id="c")]
    after = json.loads(m.document(m.condition("a", "y", "x", id="c"), patient))
    reserialized = json.dumps(
        after, sort_keys=True, ensure_ascii=False, indent=2
    ).replace("/", "\\/")
    bundles = [
        m.raw_row(*before),
        m.raw_row(raw_bundle=reserialized, loaded="2025-02-01"),
    ]
    folder = m.write_tables(tmp_path, raw_bundles=bundles)
    assert queries.bundle_version_diff(spark, folder).first()[4:] == (0, 0, 1, 1)


def test_patient_history_creates_new_version_when_values_revert(spark, tmp_path):
    cities = ["Here", "Here", None, None, "Here"]
    patients = [m.patient("a", address=[{"city": city}]) for city in cities]
    rows = [
        m.raw_row(patient, loaded=f"2025-01-0{day}")
        for day, patient in enumerate(patients, 1)
    ]
    versions = records(
        queries.patient_history(
            spark, m.write_tables(tmp_path, raw_bundles=rows)
        ).orderBy("version")
    )
    assert [
        (row["version"], row["city"], row["valid_from"].day, row["valid_to"])
        for row in versions
    ] == [
        (1, "Here", 1, m.at("2025-01-03")),
        (2, None, 3, m.at("2025-01-05")),
        (3, "Here", 5, None),
    ]
