"""Data-dictionary jobs over the parsed dictionary file and the column-metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.dictionary import dictionary_drift, dictionary_sync, read_dictionary_file
from tablewright.plans.common import read
from tablewright.sinks.tables import TableSpec, create_table, replace_rows, write_append
from tablewright.workspace import run_database

METADATA_KEY = ("catalog_name", "schema_name", "table_name", "column_name", "tag_key")


def data_dictionary_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert column comments and tags from the dictionary into the metadata table."""
    metadata = read(spark, data_dir, "column_metadata")
    db, _ = run_database(spark, "dictionary_sync")
    name = f"{db}.column_metadata"
    create_table(spark, TableSpec(name=name, schema=metadata.schema, keys=METADATA_KEY))
    write_append(metadata, name)
    synced = dictionary_sync(read(spark, data_dir, "dictionary_entries"), spark.table(name))
    replace_rows(synced, name)
    return spark.table(name)


def sync_dictionary_file(spark: SparkSession, path: str, metadata_table: str) -> DataFrame:
    """Read a pipe-delimited data-dictionary file (header line; later lines win), drop
    repeated lines, merge its comments and tags into the column-metadata table and
    return the table afterwards."""
    entries = read_dictionary_file(spark, path)
    replace_rows(dictionary_sync(entries, spark.table(metadata_table)), metadata_table)
    return spark.table(metadata_table)


def metadata_table(spark: SparkSession, metadata: DataFrame, job: str) -> str:
    """Create this run's column-metadata table and load the documented state into it."""
    db, _ = run_database(spark, job)
    name = f"{db}.column_metadata"
    create_table(spark, TableSpec(name=name, schema=metadata.schema, keys=METADATA_KEY))
    write_append(metadata, name)
    return name


def data_dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions, changes, removals and undocumented columns between the dictionary and
    the documented column metadata."""
    return dictionary_drift(read(spark, data_dir, "dictionary_entries"), read(spark, data_dir, "column_metadata"))
