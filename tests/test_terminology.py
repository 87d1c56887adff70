from collections import Counter

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import ReferenceSqlRunner, assert_same_rows
from wardhouse.measures.queries import value_set_release_impact
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.tables import open_tables
from wardhouse.terminology import queries
from wardhouse.terminology.releases import read_release
from wardhouse.terminology.value_sets import DIABETES, Terminology


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("max_inline_codes", [0, 3, 100])
def test_value_set_membership_matches_for_inline_and_join_lookups(
    spark, tmp_path, max_inline_codes
):
    codes = ["it's", "back\\slash", "${spark.app.name}"]
    members = m.VALUE_SETS * 2 + [m.member(DIABETES, code) for code in codes]
    tables = open_tables(spark, m.write_tables(tmp_path, ref_value_sets=members))
    terminology = Terminology(
        tables.read("ref_value_sets"),
        tables.read("ref_code_system_map"),
        max_inline_codes,
    )
    expected = [
        *((code, m.CLINICAL_SYSTEM, True) for code in ["diabetes", *codes]),
        *((code, m.CLINICAL_SYSTEM, False) for code in ["Diabetes", "emergency", None]),
        *(("diabetes", system, False) for system in [m.LAB_SYSTEM, "unmapped", None]),
    ]
    codes_df = create_literal_df(spark, expected, "c string, s string, hit boolean")
    assert_same_rows(
        terminology.flag(codes_df.drop("hit"), "hit", DIABETES, "c", "s"), codes_df
    )
    assert_same_rows(
        terminology.keep(codes_df, DIABETES, "c", "s"), codes_df.where("hit")
    )
    assert terminology.keep(codes_df, "unknown set", "c", "s").isEmpty()


def test_release_is_loaded_unchanged_and_overwrites_previous_load(
    spark, folder, warehouse
):
    release = brute_force.read_release_tables(folder)
    for _ in range(2):
        loaded_df = queries.load_terminology(spark, folder, warehouse.root)

    def get_min_uri(oid):
        uris = [
            row["fhir_uri"]
            for row in release["ref_code_system_map"]
            if oid and row["vsac_oid"] == oid
        ]
        return min(filter(None, uris), default=None)

    expected = Counter(
        (*row.values(), get_min_uri(row["code_system_oid"]))
        for row in release["ref_value_sets"]
    )
    assert Counter(map(tuple, loaded_df.collect())) == expected
    warehouse.refresh()
    for table, rows in release.items():
        assert_same_rows(warehouse.read(table), m.arrow_table(table, rows))


def test_crlf_is_preserved_only_in_quoted_fields(spark, tmp_path):
    for name, header in m.RELEASE_HEADERS.items():
        (tmp_path / name).write_bytes(header.replace("\n", "\r\n").encode())
    with (tmp_path / "ref_value_sets.csv").open("ab") as file:
        file.write(b'1,"two\r\nlines",a,1.1\r\n\r\n2,"one\nbreak",b,"1,2"\r\n3,,c,\r\n')
    assert list(
        map(tuple, read_release(spark, str(tmp_path)).value_sets.collect())
    ) == [
        ("1", "two\r\nlines", "a", "1.1"),
        ("2", "one\nbreak", "b", "1,2"),
        ("3", None, "c", None),
    ]


def test_missing_terminology_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="no terminology"):
        Terminology.of(warehouse)


def test_missing_release_file_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_release(spark, str(tmp_path))


def test_release_diff_reports_added_and_removed_codes(spark, folder):
    old, new = (
        {
            key
            for row in rows
            if None
            not in (key := (row["value_set_oid"], row["code_system_oid"], row["code"]))
        }
        for rows in (
            m.read_rows(folder, "ref_value_sets"),
            brute_force.read_release_tables(folder)["ref_value_sets"],
        )
    )
    expected = [
        (*key, change, key[0] not in {oid for oid, *_ in right_keys})
        for left_keys, right_keys, change in (
            (new, old, "added"),
            (old, new, "removed"),
        )
        for key in left_keys - right_keys
    ]
    assert sorted(
        map(tuple, queries.value_set_release_diff(spark, folder).collect())
    ) == sorted(expected)


def test_release_impact_matches_diff_of_full_builds(spark, folder, tmp_path):
    sql = """
        SELECT DISTINCT patient_id, is_diabetic,
               CASE WHEN in_denominator THEN coalesce(numerator_reason, 'CONTROLLED') ELSE 'NOT_ELIGIBLE' END AS outcome
        FROM dim_patient LEFT JOIN cms122_measure USING (patient_id) WHERE patient_id IS NOT NULL"""
    old, new = (
        {
            row["patient_id"]: row
            for row in ReferenceSqlRunner(tables_dir).query(sql).to_pylist()
        }
        for tables_dir in (
            folder,
            m.write_tables(tmp_path, folder, **brute_force.read_release_tables(folder)),
        )
    )
    expected = [
        (
            key,
            old[key]["is_diabetic"],
            new[key]["is_diabetic"],
            old[key]["outcome"],
            new[key]["outcome"],
        )
        for key in old
        if old[key] != new[key]
    ]
    assert expected
    assert sorted(
        map(tuple, value_set_release_impact(spark, folder).collect())
    ) == sorted(expected)
