import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up as m
from wardhouse.ingestion.loader import Loader
from wardhouse.sources import discovery
from wardhouse.sources.folders import Folder
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.landing import FileIngestion


def test_distributed_listing_matches_spark_listing_without_file_index(
    spark, tmp_path, monkeypatch
):
    visible_files = [
        "top.json",
        "day 1/a%20+b.json",
        "day 1/deep/er/empty.json",
        "_hour=1/c.json",
    ]
    for name in (
        *visible_files,
        ".draft.json",
        "_temporary/d.json",
        "day 1/.hidden/e.json",
        "day 1/_f.json",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else "{}")
    folder = Folder(spark, str(tmp_path)).uri
    distributed_listing_df = discovery.find_files(spark, folder)
    monkeypatch.setattr(discovery, "_arrow_reaches", lambda _: False)
    for listing_df in (distributed_listing_df, discovery.find_files(spark, folder)):
        assert sorted(row.path for row in listing_df.collect()) == sorted(
            f"{folder}/{name}" for name in visible_files
        )
    assert distributed_listing_df.inputFiles() == []


class FailAfterIngestLoader(Loader):
    def ingest_as(self, load_id, listing):
        super().ingest_as(load_id, listing)
        raise ConnectionError("lost after the load")


def test_file_arriving_between_crash_and_restart_is_loaded_in_separate_batch(
    spark, tmp_path, warehouse
):
    def write_and_ingest(name, loader_class):
        job = FileIngestion(
            loader_class(Warehouse(spark, warehouse.root)), str(tmp_path / "landing")
        )
        source = job.source()
        (tmp_path / "landing" / name).write_text(m.document(m.patient(name)))
        job.catch_up(source)

    with pytest.raises(StreamingQueryException, match="lost"):
        write_and_ingest("a.json", FailAfterIngestLoader)
    write_and_ingest("b.json", Loader)
    warehouse.refresh()
    loaded_rows = warehouse.read("raw_bundles").collect()
    assert sorted((row.source_filename, row.load_id[-2:]) for row in loaded_rows) == [
        ("a.json", "-0"),
        ("b.json", "-1"),
    ]
