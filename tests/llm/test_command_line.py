from tests.llm.corpus import read_sample_rows
from wardhouse.llm.__main__ import main


def test_job_writes_parquet_output(spark, data_dir, tmp_path):
    main(["shard_assignments", data_dir, str(tmp_path / "shards")])
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(
        read_sample_rows(data_dir)
    )
