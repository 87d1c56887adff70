"""Open a job's source and target tables: a warehouse, or a plain folder of `<table>.parquet`."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wardhouse.session import configure
from wardhouse.sources.folders import Folder
from wardhouse.sources.schemas import SCHEMAS, create_literal_df
from wardhouse.sources.scratch import new_scratch_path
from wardhouse.sources.warehouse import CATALOG_FOLDER, Warehouse


class Tables(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame: ...

    def parts(self, table: str) -> list[str]: ...


class ParquetTables:
    """A read-only export with one Parquet file or folder per standard table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._folder = folder

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(*self.parts(table))

    def parts(self, table: str) -> list[str]:
        return [f"{self._folder}/{table}.parquet"]


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open `data_dir` as a warehouse if it has a catalog, otherwise as plain Parquet tables."""
    if Folder(spark, data_dir).has(CATALOG_FOLDER):
        return Warehouse(spark, data_dir)
    return ParquetTables(spark, data_dir)


def read_optional_table(tables: Tables, table: str) -> DataFrame:
    """Read an optional standard table, returning an empty DataFrame if it is missing."""
    if all(Folder(tables.spark, part).exists() for part in tables.parts(table)):
        return tables.read(table)
    return create_literal_df(tables.spark, [], SCHEMAS[table])


def open_target_warehouse(spark: SparkSession, target: str | None = None) -> Warehouse:
    """Open the warehouse at `target`, or a new one in scratch space for a dry run."""
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse"))


def clone_tables(source: Tables, target: Warehouse, *tables: str) -> Warehouse:
    """Shallow-clone the tables missing from `target`. Data files are shared until a table is rewritten."""
    with target.commit() as commit:
        for table in set(tables) - set(target.tables()):
            for path in source.parts(table):
                commit.adopt(table, path)
    return target
