import json
import re
from itertools import pairwise
from pathlib import Path

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import assert_same_rows, records
from wardhouse.ingestion import clustering, flags, queries, supersession
from wardhouse.ingestion.clustering import recluster
from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.stages import (
    ORGANIZATION,
    PATIENT,
    PRACTITIONER,
    list_stage_files,
    raw_rows,
    stage_folders,
)
from wardhouse.ingestion.supersession import (
    outdated_bundle_ids,
    supersede,
    supersede_by_load,
)
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import open_tables
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import subjects


@pytest.fixture
def folders(tmp_path):
    """Create stage folders and write synthetic files directly into them. One file is deliberately truncated."""
    folders = stage_folders(str(tmp_path / "stages"))
    files_by_stage = {
        ORGANIZATION: {
            "hospitals.json": m.document({"resourceType": "Organization", "id": "o"})
        },
        PRACTITIONER: {
            "doctors.json": m.document({"resourceType": "Practitioner", "id": "d"}),
            "cut.json": "{",
        },
        PATIENT: {
            "charts.lines.json": "\n".join(
                m.document(m.patient(name)) for name in "ab"
            ),
            "notes.txt": "x",
        },
    }
    for stage, files in files_by_stage.items():
        Path(folders[stage]).mkdir(parents=True)
        for name, text in files.items():
            Path(folders[stage], name).write_text(text)
    return folders


class FailingLoader(Loader):
    """Loader that fails after writing practitioner documents, recording the manifest state other readers see."""

    def write_documents(self, commit, load):
        counts = super().write_documents(commit, load)
        if load.stage == PRACTITIONER:
            self.seen = outcomes(Warehouse(self.warehouse.spark, self.warehouse.root))
            raise ConnectionError('it\'s "down"\n')
        return counts


def outcomes(warehouse, load_ids=None):
    rows = warehouse.read("load_manifest").collect()
    return sorted(
        (row.stage_name, row.load_status, row.rows_loaded, row.rows_rejected)
        for row in rows
        if load_ids is None or row.load_id in load_ids
    )


def test_failed_load_commits_no_rows_and_next_run_recovers(spark, warehouse, folders):
    failing_loader = FailingLoader(warehouse)
    with pytest.raises(ConnectionError):
        failing_loader.ingest(folders)
    assert failing_loader.seen == [
        ("organization", "LOADED", 1, 0),
        ("practitioner", "PENDING", None, None),
    ]
    assert outcomes(warehouse) == [
        ("organization", "LOADED", 1, 0),
        ("practitioner", "FAILED", 0, 0),
    ]
    payload = json.loads(
        warehouse.read("load_manifest")
        .where("load_status = 'FAILED'")
        .first()
        .error_message
    )
    assert (payload["error_type"], payload["error_message"]) == (
        "ConnectionError",
        'it\'s "down"\n',
    )
    assert "timestamp" in payload
    assert (raw_rows(warehouse).count(), warehouse.read("quarantine").count()) == (1, 0)

    warehouse = Warehouse(spark, warehouse.root, max_parts=1)
    assert outcomes(warehouse, Loader(warehouse).ingest(folders)) == [
        ("organization", "SKIPPED", 0, 0),
        ("patient", "LOADED", 2, 0),
        ("practitioner", "PARTIAL", 1, 1),
    ]
    assert {
        status
        for _, status, *_ in outcomes(warehouse, Loader(warehouse).ingest(folders))
    } == {"SKIPPED"}
    assert (raw_rows(warehouse).count(), warehouse.read("quarantine").count()) == (4, 1)
    assert Path(folders[PRACTITIONER], "cut.json").exists()


def test_resuming_a_load_id_preserves_row_counts(spark, warehouse, folders):
    with pytest.raises(ConnectionError):
        FailingLoader(warehouse).ingest_as("run 1", list_stage_files(spark, folders))
    assert [status for _, status, *_ in outcomes(warehouse)] == [
        "LOADED",
        "PENDING",
        "FAILED",
    ]
    warehouse.replace("load_manifest", warehouse.read("load_manifest"))
    Loader(warehouse).ingest_as("run 1", list_stage_files(spark, folders))
    assert outcomes(warehouse) == [
        ("organization", "LOADED", 1, 0),
        ("patient", "LOADED", 2, 0),
        ("practitioner", "PARTIAL", 1, 1),
    ]


def test_invalid_utf8_is_quarantined(warehouse, folders):
    # Deliberately invalid UTF-8.
    Path(folders[PATIENT], "latin.json").write_bytes(b'{"a": "\xe9"}')
    Loader(warehouse).ingest(folders)
    rejected_rows = (
        warehouse.read("quarantine")
        .select("source_filename", "reason", "size_bytes", "raw_bundle")
        .collect()
    )
    assert sorted(map(tuple, rejected_rows)) == [
        ("cut.json", "malformed", 1, "{"),
        ("latin.json", "malformed", 10, '{"a": "�"}'),
    ]


def test_load_handles_empty_files_and_long_non_ascii_filenames(spark, tmp_path):
    long_name = "Карта пациента " * 8
    bundle = m.document(m.patient("a"))
    files = {
        f"{long_name}.json": bundle,
        f"{long_name}.lines.json": f"{bundle}\r\n\r\n7\r\n",
    }
    files |= {"none.json": "", "none.lines.json": ""}
    folder = m.write_tables(
        tmp_path, stage_files=[m.landing_file_row(*file) for file in files.items()]
    )
    rejected_rows = queries.rejected_documents(
        spark, folder, str(tmp_path / "warehouse")
    ).collect()
    assert sorted(map(tuple, rejected_rows)) == [
        ("none.json", 1, "patient", "blank", 0),
        (f"{long_name}.lines.json", 2, "patient", "not_object", 1),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert dict(
        warehouse.read("raw_bundles").select("source_filename", "raw_bundle").collect()
    ) == {
        f"{long_name}.json": bundle,
        f"{long_name}.lines.json": bundle,
    }
    assert (
        warehouse.read("load_manifest")
        .where("stage_name = 'patient'")
        .first()
        .file_count
        == 4
    )


def test_load_handles_special_characters_in_filenames(warehouse, folders):
    stems = ("2025-04-01T10:00", "a%20b+c #?", "Карта [1]")
    names = {f"{stem}{suffix}" for stem in stems for suffix in (".json", ".lines.json")}
    for name in names:
        Path(folders[PATIENT], name).write_text("{}")
    Loader(warehouse).ingest(folders)
    assert {row.source_filename for row in warehouse.read("raw_bundles").collect()} == {
        *names,
        "charts.lines.json",
    }


def test_load_reads_files_without_python_udfs(spark, folders):
    source, files_df = list_stage_files(spark, folders)
    texts_df = source.read_texts(
        files_df.selectExpr("*", "endswith(file_name, '.lines.json') AS by_line")
    )
    assert texts_df.count() == 5
    assert not re.search(
        "Python|Arrow|Pandas", texts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_load_timestamp_is_later_than_all_existing_loads(spark, warehouse, folders):
    future_row = m.raw_row(m.patient("a"), loaded="2999-01-01", id="future")
    warehouse.replace(
        "raw_bundles", spark.createDataFrame(m.arrow_table("raw_bundles", [future_row]))
    )
    Loader(warehouse).ingest(folders)
    assert [row.raw_id for row in supersede(warehouse).collect()] == ["future"]


@pytest.mark.parametrize(
    ("folder", "statements"), [("data_dir", "sql"), ("awkward_dir", "awkward_sql")]
)
def test_documents_are_loaded_unchanged_with_lineage(
    spark, request, warehouse, folder, statements
):
    folder, statements = request.getfixturevalue(folder), request.getfixturevalue(
        statements
    )
    loaded_df = queries.load_raw_documents(spark, folder, warehouse.root)
    expected = statements.query(
        """SELECT stage_name, file_name AS source_filename, file_row_number, entry_count,
                  'synthea' AS source_system, false AS is_superseded
           FROM new_documents WHERE reason IS NULL"""
    )
    assert_same_rows(loaded_df.select(expected.column_names), expected)
    assert loaded_df.select("raw_id").dropna().distinct().count() == expected.num_rows

    warehouse.refresh()
    manifest_df = warehouse.read("load_manifest")
    assert loaded_df.join(
        manifest_df, ["load_id", "stage_name", "datetime_loaded"], "left_anti"
    ).isEmpty()
    existing_df = open_tables(spark, folder).read("raw_bundles")
    assert existing_df.exceptAll(warehouse.read("raw_bundles")).isEmpty()
    added_rows = warehouse.read("raw_bundles").exceptAll(existing_df).dropna().collect()
    assert sorted(
        (row.source_filename, row.raw_bundle.strip()) for row in added_rows
    ) == sorted(
        (row["source_filename"], row["raw_bundle"].strip())
        for row in brute_force.new_patient_rows(folder)
    )
    assert queries.load_raw_documents(spark, folder, warehouse.root).isEmpty()


def test_supersession_only_updates_flags(spark, awkward_dir, warehouse):
    queries.supersede_bundles(spark, awkward_dir, warehouse.root)
    warehouse.refresh()
    expected = brute_force.recompute_superseded_flags(
        m.read_rows(awkward_dir, "raw_bundles"), keep_stored=True
    )
    assert_same_rows(
        warehouse.read("raw_bundles"), m.arrow_table("raw_bundles", expected)
    )
    parts = warehouse.parts("raw_bundles")
    assert supersede(warehouse).isEmpty()
    assert warehouse.parts("raw_bundles") == parts


def append_bundles(warehouse, rows):
    with warehouse.commit() as commit:
        commit.append(
            "raw_bundles",
            warehouse.spark.createDataFrame(m.arrow_table("raw_bundles", rows)),
        )


def source_filename_ranges(df):
    names_by_file = {}
    for row in records(df.select("_metadata.file_path", "source_filename")):
        names_by_file.setdefault(row["file_path"], []).append(row["source_filename"])
    assert all(names == sorted(names) for names in names_by_file.values())
    return sorted((names[0], names[-1]) for names in names_by_file.values())


def test_supersession_is_incremental_and_preserves_clustering(warehouse, monkeypatch):
    append_bundles(
        warehouse, [m.raw_row(m.patient(f"p{n}"), id=f"old {n:02}") for n in range(80)]
    )
    assert supersede(warehouse).isEmpty()
    clustered_df = recluster(warehouse, PATIENT)
    parsed_counts = []
    monkeypatch.setattr(
        supersession,
        "subjects",
        lambda raw, kind: parsed_counts.append(raw.count()) or subjects(raw, kind),
    )

    append_bundles(warehouse, [m.raw_row(m.patient("p3"), loaded="2025-02-01")])
    assert [row.raw_id for row in supersede(warehouse).collect()] == ["old 03"]
    assert (
        len(
            set(clustered_df.inputFiles())
            - set(warehouse.read("raw_bundles").inputFiles())
        )
        == 1
    )

    monkeypatch.setattr(flags, "FLAGS_PER_BATCH", 12)
    append_bundles(
        warehouse,
        [m.raw_row(m.patient(f"p{n}"), loaded="2025-03-01") for n in range(0, 80, 2)],
    )
    assert supersede(warehouse).count() == 40
    old_df = warehouse.read("raw_bundles").where("startswith(raw_bundle_id, 'old')")
    assert (parsed_counts, old_df.count(), old_df.where("is_superseded").count()) == (
        [1, 40],
        80,
        41,
    )
    assert source_filename_ranges(old_df) == source_filename_ranges(clustered_df)


def test_supersede_by_load_only_flags_bundles_sharing_patient_ids(warehouse):
    a, b, c = map(m.patient, "abc")
    load_rows = [
        m.raw_row(a, b, id="given", loaded="2025-02-01"),
        m.raw_row(a, id="also given", loaded="2025-02-01"),
    ]
    later_rows = [
        m.raw_row(b, id="later", loaded="2025-03-01"),
        m.raw_row(c, id="unrelated", loaded="2025-03-01"),
    ]
    append_bundles(
        warehouse,
        [
            m.raw_row(a, a, b, c, id="earlier"),
            m.raw_row(c, id="outdated by another"),
            *load_rows,
            *later_rows,
        ],
    )
    assert supersede_by_load(warehouse, "unknown").isEmpty()
    superseded_df = supersede_by_load(warehouse, "load 2025-02-01")
    assert dict(superseded_df.select("raw_id", "shared_ids").collect()) == {
        "earlier": 2,
        "later": 1,
    }
    assert supersede_by_load(warehouse, "load 2025-02-01").isEmpty()
    assert {row.raw_id for row in supersede(warehouse).collect()} == {
        "given",
        "outdated by another",
    }


def test_outdated_bundle_ids_match_brute_force(spark, awkward_dir, hot_and_cold):
    outdated_df = outdated_bundle_ids(
        materialize(subjects(open_tables(spark, awkward_dir).read("raw_bundles")))
    )
    recomputed_rows = brute_force.recompute_superseded_flags(
        m.read_rows(awkward_dir, "raw_bundles")
    )
    expected = [row["raw_bundle_id"] for row in recomputed_rows if row["is_superseded"]]
    assert sorted(row.raw_bundle_id for row in outdated_df.collect()) == sorted(
        expected
    )


def test_reclustering_preserves_rows_and_writes_disjoint_file_ranges(
    spark, data_dir, sql, warehouse
):
    report_df = queries.recluster_raw_bundles(spark, data_dir, warehouse.root)
    expected = sql.query(
        """SELECT source_filename, count(*) AS row_count, count(*) FILTER (NOT is_superseded) AS live_count,
                  CAST(sum(strlen(raw_bundle)) AS BIGINT) AS document_bytes,
                  min(datetime_loaded) AS first_loaded_at, max(datetime_loaded) AS last_loaded_at
           FROM raw_bundles GROUP BY source_filename"""
    )
    assert_same_rows(report_df.drop("data_file_count"), expected)
    warehouse.refresh()
    clustered_df = warehouse.read("raw_bundles")
    assert_same_rows(clustered_df, open_tables(spark, data_dir).read("raw_bundles"))
    ranges = source_filename_ranges(clustered_df)
    assert len(ranges) > 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_reclustering_splits_large_source_file_across_data_files(spark, tmp_path):
    folder = m.write_tables(
        tmp_path,
        raw_bundles=[m.raw_row(source_filename="all.lines.json") for _ in range(200)],
    )
    assert queries.recluster_raw_bundles(spark, folder).first().data_file_count > 1


def test_reclustering_sizes_files_by_uncompressed_document_bytes(
    warehouse, monkeypatch
):
    file_count = 3 * warehouse.spark.sparkContext.defaultParallelism
    append_bundles(
        warehouse,
        [m.raw_row(raw_bundle="{}".ljust(10_000)) for _ in range(10 * file_count)],
    )
    monkeypatch.setattr(clustering, "DATA_FILE_BYTES", 100_000)
    ranges = source_filename_ranges(recluster(warehouse, PATIENT))
    assert len(ranges) == file_count
    assert all(prev_max < next_min for (_, prev_max), (next_min, _) in pairwise(ranges))
