import re
import unicodedata
from itertools import combinations
from random import Random

import pytest

from tests import made_up as m
from tests.comparison import ReferenceSqlRunner, assert_same_rows
from wardhouse.identity import matching, queries
from wardhouse.sources.tables import open_tables
from wardhouse.staging import live_bundles


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def plain_letters(name):
    return re.sub(r"[\W\d_]", "", unicodedata.normalize("NFD", name or "")).lower()


def brute_force_matching_pairs(folder):
    latest_records = ReferenceSqlRunner(folder).query(
        """SELECT patient_id, birth_date, first_name, last_name FROM patient_records
           WHERE NOT is_superseded AND patient_id IS NOT NULL
           QUALIFY row_number() OVER (
               PARTITION BY patient_id ORDER BY loaded_at DESC, raw_bundle_id DESC, entry_index DESC) = 1"""
    )
    patients = [
        (patient_id, birth_date, *map(plain_letters, names))
        for patient_id, birth_date, *names in map(
            dict.values, latest_records.to_pylist()
        )
    ]
    return [
        (a[0], b[0], a[1], edit_distance(a[3], b[3]))
        for a, b in combinations(sorted(filter(all, patients)), 2)
        if a[1:3] == b[1:3] and edit_distance(a[3], b[3]) <= 1
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_match_candidates_equal_brute_force_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert sorted(
        map(tuple, queries.patient_match_candidates(spark, folder).collect())
    ) == brute_force_matching_pairs(folder)


def test_skewed_block_has_no_missing_or_duplicate_pairs(
    spark, tmp_path, everything_hot
):
    rng = Random(8)
    names = ["".join(rng.choices("abé𐐨", k=rng.randint(1, 4))) for _ in range(100)] + [
        "ab"
    ] * 30
    patients = [
        m.patient(f"p{n}", name=[{"given": ["Same"], "family": name}])
        for n, name in enumerate(names)
    ]
    folder = m.write_tables(tmp_path, raw_bundles=[m.raw_row(*patients)])
    records_df = matching.prepare_match_records(
        live_bundles(open_tables(spark, folder))
    )
    assert sorted(
        map(tuple, matching.candidate_pairs(records_df, tile_records=4).collect())
    ) == brute_force_matching_pairs(folder)


def test_master_patient_index_links_transitively_and_ignores_placeholders(
    spark, tmp_path
):
    identifiers = {
        "d": [("s", "1")],
        "b": [("s", "1"), ("s", "2")],
        "c": [("s", "2"), ("s", "UNKNOWN")],
        "a": [("s", "UNKNOWN"), ("s", ""), (None, "1"), ("other", "2")],
        "e": [("s", ""), (None, "1")],
    }
    patients = [
        m.patient(patient_id, identifier=[m.identifier(v, s) for s, v in pairs])
        for patient_id, pairs in identifiers.items()
    ]
    index_df = queries.master_patient_index(
        spark, m.write_tables(tmp_path, raw_bundles=[m.raw_row(*patients)])
    )
    assert [
        row.global_patient_id for row in index_df.orderBy("patient_id").collect()
    ] == ["a", "b", "b", "b", "e"]


def test_each_natural_key_has_a_unique_surrogate_key(spark, awkward_dir, awkward_sql):
    keys_df = queries.surrogate_keys(spark, awkward_dir)
    expected = awkward_sql.query(
        """SELECT source_system, resource_type, resource_id, min(loaded_at) AS first_loaded_at FROM bundle_resources
           WHERE resource_id IS NOT NULL
             AND resource_type IN ('Patient', 'Encounter', 'Condition', 'Observation', 'MedicationRequest')
           GROUP BY ALL"""
    )
    assert_same_rows(keys_df.drop("surrogate_key"), expected)
    assert (
        keys_df.select("surrogate_key").dropna().distinct().count() == expected.num_rows
    )


def test_surrogate_keys_depend_only_on_natural_key(spark, tmp_path):
    rows = [
        m.raw_row(m.patient("Patient1"), source_system="a"),
        m.raw_row(m.patient("1"), source_system="aPatient"),
    ]
    all_keys, subset_keys = (
        {
            row[-1]
            for row in queries.surrogate_keys(
                spark, m.write_tables(tmp_path / name, raw_bundles=bundles)
            ).collect()
        }
        for name, bundles in (("both", rows), ("alone", rows[1:]))
    )
    assert len(all_keys) == 2
    assert subset_keys < all_keys
