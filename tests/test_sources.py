from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from wardhouse.session import configure, run_in_parallel
from wardhouse.sources.files import LandedFiles
from wardhouse.sources.folders import Folder
from wardhouse.sources.keyed_table import KeyedTable, read_current_rows
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from wardhouse.sources.tables import clone_tables, open_tables
from wardhouse.sources.uploads import write_files
from wardhouse.sources.warehouse import ConcurrentModificationError, Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def local(uri):
    return Path(uri.removeprefix("file:"))


def test_appends_and_replacements_persist_across_runs(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot_df = warehouse.read("numbers")
    with warehouse.commit() as commit:
        commit.append("numbers", spark.range(5, 6), part="extra")
        commit.mark("job", 4)
    with warehouse.commit() as commit:
        commit.append("numbers", spark.range(7, 8), part="extra")
    reopened = open_tables(spark, warehouse.root)
    assert (ids(reopened.read("numbers")), reopened.progress("job")) == ([0, 1, 7], 4)
    assert (
        ids(reopened.replace("numbers", spark.range(9, 10)))
        == ids(reopened.read("numbers"))
        == [9]
    )
    assert ids(snapshot_df) == [0, 1]


def test_failed_commit_leaves_tables_unchanged(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    with pytest.raises(Exception, match="stopped midway"), warehouse.commit() as commit:
        commit.replace("first", spark.range(5))
        commit.replace(
            "second",
            spark.range(1).selectExpr("string(raise_error('stopped midway')) AS x"),
        )
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.tables(), ids(reopened.read("first"))) == (["first"], [0])


def test_conflicting_write_raises_concurrent_modification_error(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ConcurrentModificationError):
        other_writer.replace("numbers", spark.range(2))
    assert ids(Warehouse(spark, warehouse.root).read("numbers")) == [0]


def test_writes_to_different_tables_do_not_conflict(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.commit() as commit:
        commit.replace("first", spark.range(1))
        other_writer.replace("second", spark.range(2))
    assert Warehouse(spark, warehouse.root).tables() == ["first", "second"]


def test_concurrent_non_conflicting_commits_all_succeed(spark, warehouse):
    def commit_progress(name):
        writer = Warehouse(spark, warehouse.root)
        for number in range(25):
            with writer.commit() as commit:
                commit.mark(f"{name} {number}", number)

    run_in_parallel(spark, commit_progress, "abcd")
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.version == 100
    assert all(
        reopened.progress(f"{name} {number}") == number
        for name in "abcd"
        for number in range(25)
    )


def test_reading_unwritten_table_returns_empty_or_raises(warehouse):
    assert warehouse.read("raw_bundles").count() == 0
    with pytest.raises(LookupError):
        warehouse.read("dim_patient")


def test_modifying_clone_does_not_affect_source(spark, data_dir, warehouse):
    source = open_tables(spark, data_dir)
    clone_tables(source, warehouse, "load_manifest")
    assert (
        warehouse.read("load_manifest").count()
        == source.read("load_manifest").count()
        > 1
    )
    warehouse.replace("load_manifest", warehouse.read("load_manifest").limit(1))
    clone_tables(source, warehouse, "load_manifest")
    assert (
        warehouse.read("load_manifest").count()
        == 1
        < source.read("load_manifest").count()
    )


def test_keyed_table_upserts_and_deletes_by_key(spark, warehouse):
    warehouse.max_parts = 2
    table = KeyedTable(warehouse, "keyed", ["key"])
    merges = [
        (
            [("a", 1), ("a", 2), ("b", 3), ("c", 4)],
            [],
            [("a", 1), ("a", 2), ("b", 3), ("c", 4)],
        ),
        ([("a", 5)], ["b", "unknown"], [("a", 5), ("c", 4)]),
        ([("b", 6)], ["a"], [("b", 6), ("c", 4)]),
        ([("c", 7)], [], [("b", 6), ("c", 7)]),
    ]
    for upserts, deleted_keys, expected in merges:
        with warehouse.commit() as commit:
            deleted_keys_df = create_literal_df(
                spark, [(key,) for key in deleted_keys], "key string"
            )
            table.merge(
                commit,
                create_literal_df(spark, upserts, "key string, x int"),
                deleted_keys_df,
            )
        table.compact()
        assert (
            sorted(map(tuple, read_current_rows(warehouse, "keyed").collect()))
            == expected
        )
        assert (
            max(
                Counter(
                    part.rpartition("/")[2] for part in warehouse.parts("keyed")
                ).values()
            )
            <= 2
        )


def test_batch_reads_and_compacts_only_matching_buckets(spark, warehouse):
    warehouse.max_parts = 1
    table = KeyedTable(warehouse, "keyed", ["id"])
    with warehouse.commit() as commit:
        table.merge(commit, spark.range(200))
    initial_parts = set(warehouse.parts("keyed"))
    matched_df = table.matching(spark.range(7, 8))
    assert (ids(matched_df), len(matched_df.inputFiles()), len(initial_parts)) == (
        [7],
        1,
        8,
    )
    with warehouse.commit() as commit:
        table.merge(commit, spark.range(7, 8))
    table.compact()
    assert (
        len(initial_parts & set(warehouse.parts("keyed"))),
        len(warehouse.parts("keyed")),
    ) == (7, 8)
    assert ids(table.read()) == list(range(200))


def test_compaction_skips_large_base_part_and_retains_tombstones(spark, warehouse):
    warehouse.max_parts = 2
    table = KeyedTable(warehouse, "keyed", ["id"])
    with warehouse.commit() as commit:
        table.merge(commit, spark.range(40_000))
    base_parts = set(warehouse.parts("keyed"))
    for _ in range(2):
        with warehouse.commit() as commit:
            table.merge(commit, spark.range(0), deleted_keys=spark.range(7, 8))
    table.compact()
    assert (
        base_parts < set(warehouse.parts("keyed"))
        and len(warehouse.parts("keyed")) == len(base_parts) + 1
    )
    assert table.read().count() == 39_999


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    outer_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "x").startswith(Folder(spark, checkpoint_dir).uri)
    with scratch_scope(spark):
        (inner_df,) = run_in_parallel(spark, materialize, [spark.range(3)])
        scratch_file = local(inner_df.inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert ids(outer_df) == [0, 1, 2]


def test_configure_preserves_existing_cluster_setting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "123")
    assert configure(session).conf.get("spark.sql.files.openCostInBytes") == "123"


def upload_files(spark, folder, files):
    files_df = create_literal_df(
        spark, list(files.items()), "file_name string, content string"
    )
    return write_files(files_df.withColumn("folder", F.lit(Folder(spark, folder).uri)))


def test_files_with_special_names_round_trip_and_are_not_overwritten(spark, tmp_path):
    names = [
        "plain.json",
        "O'Neil a+b.json",
        "_under",
        ".dot",
        "a/b",
        "../up",
        "é:*%20",
        "%%marked",
        "x.gz",
    ]
    names += ["Пациент" * 17 + ".json", "n" * 300]
    files = {name: f"content of {name}\n" for name in names} | {"empty": ""}
    folder = str(tmp_path / "a folder")
    assert upload_files(spark, folder, files) == len(files)
    assert upload_files(spark, folder, {"plain.json": "other"}) == 0
    landed = LandedFiles(spark, [folder])
    df = landed.listing().withColumn("by_line", F.lit(False))
    assert {row.file_name: row.size_bytes for row in df.collect()} == {
        n: len(c.encode()) for n, c in files.items()
    }
    assert {
        row.file_name: row.content.decode() for row in landed.read_texts(df).collect()
    } == files


@pytest.mark.parametrize("piece_bytes", [1, 7, 64, 10_000])
def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, piece_bytes):
    rng = Random(6)
    lines = [
        rng.choice(["", " ", "é" * rng.randrange(1, 30), f"line\r{n}"])
        for n in range(80)
    ] + ["last"]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines[:-1]) + lines[-1]
    (tmp_path / "big [1]+{2}.json").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", piece_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 12)
    landed = LandedFiles(session, [str(tmp_path)])
    rows = landed.read_texts(
        landed.listing().withColumn("by_line", F.lit(True))
    ).collect()
    assert {row.file_name for row in rows} == {"big [1]+{2}.json"}
    assert sorted((row.position, row.content.decode()) for row in rows) == list(
        enumerate(filter(str.strip, lines), 1)
    )


def test_line_numbering_raises_if_splits_change_between_passes(spark, tmp_path):
    (tmp_path / "big").write_text("line\n" * 100)
    session = spark.newSession()
    landed = LandedFiles(session, [str(tmp_path)])
    texts_df = landed.read_texts(landed.listing().withColumn("by_line", F.lit(True)))
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    with pytest.raises(Exception, match="changed while"):
        texts_df.collect()


def test_task_count_is_bounded_for_many_small_files(spark, tmp_path):
    max_tasks = 4 * spark.sparkContext.defaultParallelism
    for n in range(3 * max_tasks):
        (tmp_path / f"{n}.json").write_text(str(n))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1)
    landed = LandedFiles(session, [str(tmp_path)])
    texts_df = landed.read_texts(landed.listing().withColumn("by_line", F.lit(False)))
    rows = texts_df.select("content", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(row.content) for row in rows) == list(range(3 * max_tasks))
    assert len({row.task for row in rows}) <= max_tasks
