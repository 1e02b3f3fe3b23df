"""Declared tables and the writes that load them.

Tables are Parquet tables in the session catalog.  Parquet has no transaction log, so a
merge is computed as a DataFrame and written once to a fresh folder, and the catalog
then points the table at it; partitioned tables instead overwrite only the partitions a
load touches, from a staged copy.  Either way a write never reads the files it
replaces.  This assumes one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.dedup import as_list, dedup_before_write
from tablewright.operators.merge import ACTION, repeated_keys, upsert
from tablewright.sinks.clustering import cluster_rows
from tablewright.workspace import run_folder

PRIMARY_KEYS_PROPERTY = "primary_keys"
CLUSTER_PROPERTY = "cluster_columns"
# Tags are table properties whose names start with this.
TAG_PREFIX = "tag."
# Table property names Spark reserves for itself.
RESERVED_PROPERTIES = ("owner", "provider", "location", "comment")
# What Spark calls the folder of rows whose partition value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_string(value: str | None) -> str:
    """A SQL string literal (or NULL)."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value: Any) -> str:
    """A SQL literal for a default value: text, number, boolean or UTC instant."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP '{value.isoformat(sep=' ')}+00:00'"
    return sql_string(str(value))


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableSpec:
    """The declaration of a table: schema, keys, layout, comment, tags and defaults.

    Every write by column name lays the rows out by ``cluster_cols``, see ``clustering``.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    partition_cols: tuple[str, ...] = ()
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    location: str | None = None
    cluster_cols: tuple[str, ...] = ()
    tags: Mapping[str, str] = field(default_factory=dict)

    def ddl(self) -> str:
        cols = []
        for f in self.schema.fields:
            part = f"{quote(f.name)} {f.dataType.simpleString()}"
            if f.name in self.defaults:
                part += f" DEFAULT {sql_literal(self.defaults[f.name])}"
            cols.append(part)
        props = dict(self.properties)
        if self.keys:
            props[PRIMARY_KEYS_PROPERTY] = ",".join(self.keys)
        if self.cluster_cols:
            props[CLUSTER_PROPERTY] = ",".join(self.cluster_cols)
        props |= {TAG_PREFIX + tag: value for tag, value in self.tags.items()}
        text = f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(cols)}) USING parquet"
        if self.partition_cols:
            text += f" PARTITIONED BY ({', '.join(quote(c) for c in self.partition_cols)})"
        if self.location:
            text += f" LOCATION {sql_string(self.location)}"
        if self.comment is not None:
            text += f" COMMENT {sql_string(self.comment)}"
        if props:
            text += " TBLPROPERTIES (" + ", ".join(
                f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items()
            ) + ")"
        return text


def spec_from_frame(
    df: DataFrame,
    name: str,
    keys: Sequence[str] = (),
    partition_cols: Mapping[str, str] | Sequence[str] = (),
    **kwargs: Any,
) -> tuple[TableSpec, DataFrame]:
    """Derive a table declaration from a DataFrame's schema.

    ``partition_cols`` may map new partition columns to SQL expressions (for example
    ``{"delivery_date": "to_date(delivery_start)"}``); they are added to the frame.
    """
    if isinstance(partition_cols, Mapping):
        df = df.withColumns({c: F.expr(e) for c, e in partition_cols.items() if c not in df.columns})
        parts = tuple(partition_cols)
    else:
        parts = tuple(partition_cols)
    return TableSpec(name=name, schema=df.schema, keys=tuple(keys), partition_cols=parts, **kwargs), df


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table(spark: SparkSession, spec: TableSpec) -> bool:
    """Create the table if it does not exist; return whether it was created."""
    existed = table_exists(spark, spec.name)
    spark.sql(spec.ddl())
    return not existed


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def table_keys(spark: SparkSession, name: str) -> list[str]:
    """The primary keys recorded on a table, or an empty list."""
    return as_list(table_properties(spark, name).get(PRIMARY_KEYS_PROPERTY))


def table_tags(spark: SparkSession, name: str) -> dict[str, str]:
    """The tags of a table or view."""
    found = table_properties(spark, name).items()
    return {k.removeprefix(TAG_PREFIX): v for k, v in found if k.startswith(TAG_PREFIX)}


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description


def _aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def _add_columns(spark: SparkSession, name: str, df: DataFrame) -> T.StructType:
    schema = spark.table(name).schema
    new = [f for f in df.schema.fields if f.name not in schema.fieldNames()]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    return spark.table(name).schema


def _ordered_for_insert(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Columns in the table's order for a positional insert (partition columns last), rows in its layout."""
    aligned = _aligned(df, spark.table(name).schema)
    columns = as_list(table_properties(spark, name).get(CLUSTER_PROPERTY))
    return cluster_rows(aligned, columns) if columns else aligned


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a setting another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def skippable_times(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps in the Parquet type that has statistics, so that filters on them skip files."""
    return session_setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_append(df: DataFrame, name: str, schema_evolution: bool = False) -> None:
    """Append rows by column name; with ``schema_evolution`` new columns are added first.

    Columns the frame lacks are written as NULL.
    """
    spark = df.sparkSession
    if schema_evolution:
        _add_columns(spark, name, df)
    else:
        extra = [c for c in df.columns if c not in spark.table(name).columns]
        if extra:
            raise ValueError(f"columns not in table {name}: {extra}; enable schema evolution to add them")
    with skippable_times(spark):
        _ordered_for_insert(spark, name, df).write.insertInto(name)


def _plain_path(uri: str) -> str:
    """A path without its ``file:`` scheme and with single leading slash, for comparison."""
    path = re.sub(r"^file:/*", "/", uri)
    return path.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str | None:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return None if row is None else row["data_type"]


def _reads_table(df: DataFrame, name: str) -> bool:
    """Whether the frame's plan scans files of the table (then it must be staged)."""
    location = table_location(df.sparkSession, name)
    if location is None:
        return True
    root = _plain_path(location)
    return any(_plain_path(f).startswith(root + "/") or _plain_path(f) == root for f in df.inputFiles())


def stage(df: DataFrame, job: str = "staging") -> DataFrame:
    """Write a frame to a fresh staging folder and return it read back."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def _insert_over(spark: SparkSession, name: str, df: DataFrame, mode: str) -> None:
    """Overwrite a table (``static``) or the frame's partitions of it (``dynamic``), whatever the session's mode."""
    with skippable_times(spark), session_setting(spark, "spark.sql.sources.partitionOverwriteMode", mode):
        _ordered_for_insert(spark, name, df).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def _point_table(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(name)


class Written(NamedTuple):
    """A fresh folder that a write filled, and the partitions of the table that now read it.

    An unpartitioned table has one partition, ``()``.
    """

    folder: str
    partitions: frozenset[tuple]


class TableVersions:
    """Removes the files that one run wrote for a table and has replaced since.

    The newest ``keep`` replaced folders stay, for readers that began before the change.
    Only folders reported to this object are ever removed, each as a whole, once no
    partition of the table reads it: files from before the run, or from others, stay.
    """

    def __init__(self, spark: SparkSession, keep: int = 2) -> None:
        self.spark = spark
        self.keep = keep
        self.read: dict[str, frozenset[tuple]] = {}  # folders, oldest first, with the partitions that read them

    def wrote(self, written: Written | None) -> None:
        """Take note of a write, and remove what it makes superfluous."""
        if written is None:
            return
        self.read = {folder: parts - written.partitions for folder, parts in self.read.items()}
        self.read[written.folder] = written.partitions
        replaced = [folder for folder, parts in self.read.items() if not parts]
        for folder in replaced[: max(len(replaced) - self.keep, 0)]:
            path, files = _hadoop_path(self.spark, folder)
            files.delete(path, True)
            del self.read[folder]


def replace_rows(df: DataFrame, name: str, staged: bool = False) -> Written | None:
    """Replace every row of a table with the frame's rows.

    An unpartitioned table gets its new rows written once to a fresh folder under the
    checkpoint folder, and then the catalog points the table there: readers see the old
    rows or the new ones, never a half-written table, and the previous files stay where
    they were.  A partitioned table is overwritten in place from a staged copy (unless
    the caller says the frame already reads one), so the write never reads what it
    replaces.  Returns the fresh folder, if the table now reads one.
    """
    spark = df.sparkSession
    if not is_partitioned(spark, name):
        path = run_folder(spark, "table_version")
        with skippable_times(spark):
            _ordered_for_insert(spark, name, df).write.parquet(path)
        _point_table(spark, name, path)
        return Written(path, frozenset({()}))
    if not staged:
        df = stage(df)
    _insert_over(spark, name, df, "static")
    return None


def write_overwrite(df: DataFrame, name: str, overwrite_schema: bool = False) -> None:
    """Replace all rows.  A frame whose columns differ from the table's is refused unless
    ``overwrite_schema`` asks for the table to take the frame's schema.

    The table keeps its comment, tags and other properties, and its keys, partitioning,
    clustering and defaults as far as their columns are still there.
    """
    spark = df.sparkSession
    table_schema = spark.table(name).schema
    same = [(f.name, f.dataType) for f in table_schema.fields] == [
        (f.name, f.dataType) for f in df.schema.fields
    ]
    if same:
        replace_rows(df, name)
        return
    if not overwrite_schema:
        raise ValueError(f"frame schema differs from table {name}; request schema replacement to change it")
    # The new table is complete before it takes the name of the old one.
    properties = {k: v for k, v in table_properties(spark, name).items() if k not in RESERVED_PROPERTIES}
    for listed in (PRIMARY_KEYS_PROPERTY, CLUSTER_PROPERTY):
        if not set(as_list(properties.get(listed))) <= set(df.columns):
            del properties[listed]
    new = f"{name}_{uuid.uuid4().hex[:12]}"
    create_table(spark, TableSpec(
        name=new, schema=df.schema, comment=table_comment(spark, name), properties=properties,
        partition_cols=tuple(c.name for c in spark.catalog.listColumns(name) if c.isPartition and c.name in df.columns),
        location=run_folder(spark, "table_version"),
    ))
    for f in table_schema.fields:
        if "CURRENT_DEFAULT" in f.metadata and f.name in df.columns and df.schema[f.name].dataType == f.dataType:
            spark.sql(f"ALTER TABLE {new} ALTER COLUMN {quote(f.name)} SET DEFAULT {f.metadata['CURRENT_DEFAULT']}")
    write_append(df, new)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")


def write_insert_overwrite(df: DataFrame, name: str, columns: Sequence[str]) -> None:
    """Replace all rows through a named column list, keeping the table definition.

    Columns left out of the list take their declared default, else NULL.
    """
    spark = df.sparkSession
    if _reads_table(df, name):
        df = stage(df)
    cols = ", ".join(quote(c) for c in columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} ({cols}) SELECT {cols} FROM {{frame}}", frame=df.select(*columns)
    )
    spark.catalog.refreshTable(name)


def write_partition_overwrite(df: DataFrame, name: str) -> None:
    """Replace only the partitions present in the frame; all others stay."""
    spark = df.sparkSession
    if _reads_table(df, name):
        df = stage(df)
    _insert_over(spark, name, df, "dynamic")


def _hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """A path and its file system, as objects of Spark's file access."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _partition_values(name: str) -> tuple[str, ...]:
    """The values, as text, in a partition's name such as ``day=2026-01-01/bucket=3``."""
    return tuple(part.partition("=")[2] for part in name.split("/"))


def swap_partitions(df: DataFrame, name: str, replaced: Column | None = None) -> Written:
    """Replace the partitions of a table that ``replaced``, a condition on them, selects.

    The frame holds all their rows; without a condition, its own partitions are replaced.  It
    may read the table: it is written once, to a fresh folder, and the catalog then points each
    partition at its new files.  Those that are left without rows are pointed at an empty
    folder.  Partition values must be whole numbers, dates or NULL.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema
    columns = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    wrong = [c for c in columns if not isinstance(schema[c].dataType, (T.IntegralType, T.DateType))]
    if wrong:
        raise ValueError(f"partitions by {wrong} of table {name} are neither whole numbers nor dates")
    path = run_folder(spark, "partitions")
    with skippable_times(spark):
        _aligned(df, schema).write.partitionBy(*columns).parquet(f"{path}/rows")
    root, files = _hadoop_path(spark, f"{path}/rows")
    folders = [root]
    for _ in columns:
        folders = [f.getPath() for folder in folders for f in files.listStatus(folder) if f.isDirectory()]
    filled = {_partition_values("/".join(str(f).split("/")[-len(columns):])) for f in folders}
    known = {_partition_values(r["partition"]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    emptied = set()
    if replaced is not None and known - filled:
        listed = spark.createDataFrame(sorted(known - filled), [f"__{c}" for c in columns]).withColumns(
            {c: F.nullif(F.col(f"__{c}"), F.lit(NULL_PARTITION)).cast(schema[c].dataType) for c in columns}
        )
        emptied = {tuple(r) for r in listed.where(replaced).select(*[f"__{c}" for c in columns]).collect()}
        df.limit(0).drop(*columns).write.parquet(f"{path}/none")

    def partition(part: tuple[str, ...]) -> str:
        values = ["NULL" if v == NULL_PARTITION else sql_string(v) for v in part]
        return "PARTITION (" + ", ".join(f"{quote(c)} = {v}" for c, v in zip(columns, values)) + ")"

    def location(part: tuple[str, ...]) -> str:
        names = "/".join(f"{c}={v}" for c, v in zip(columns, part))
        return "LOCATION " + sql_string(f"{path}/none" if part in emptied else f"{path}/rows/{names}")

    added = [f"{partition(part)} {location(part)}" for part in sorted(filled - known)]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    # The catalog takes one partition a statement, so several are sent at a time.
    moved = [f"ALTER TABLE {name} {partition(part)} SET {location(part)}" for part in sorted(filled & known | emptied)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(spark.sql, moved))
    spark.catalog.refreshTable(name)
    return Written(path, frozenset(filled | emptied))


def _types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def touched_partitions(target: DataFrame, incoming: DataFrame, partition_col: str) -> DataFrame:
    """The target's rows in the partitions that ``incoming`` touches.

    The touched values (calendar days, say) are few, so they are read to the driver and
    become a literal filter that Spark prunes partitions with at the scan.
    """
    values = [r[0] for r in incoming.select(partition_col).distinct().collect()]
    present = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(partition_col).isNull()
    return target.where(cond)


def upsert_table(
    source: DataFrame,
    name: str,
    keys: Sequence[str] | str | None = None,
    *,
    drop_duplicates: bool = True,
    unique_keys: bool = False,
    order_by_col: str | None = "updated_at",
    write: bool = True,
    partition_col: str | None = None,
    partition_expr: str | None = None,
    **merge_options: Any,
) -> DataFrame:
    """Merge a frame into a stored table by key and return the merged rows with ``_action``.

    Keys default to those recorded on the table; a table without keys is refused, and so is
    a source that repeats a key, before anything is written.  ``unique_keys`` says that the
    caller has already reduced the source to one row per key, which saves the check.

    The merged rows are written once, with ``_action``.  An unpartitioned table is then
    pointed at those files (it reads only its own columns of them), so use the returned
    rows before the table's files are overwritten in place; a partitioned table is
    overwritten from them.

    For a table partitioned by ``partition_col``, a value derived from the key by
    ``partition_expr``, only the partitions the source touches are read, merged and
    rewritten (dynamic partition overwrite), so a load costs what it brings, not what
    the table holds; the returned rows then cover those partitions.
    """
    spark = source.sparkSession
    keys = as_list(keys) or table_keys(spark, name)
    if not keys:
        raise ValueError(f"no keys given or recorded for table {name}")
    if drop_duplicates:
        source = dedup_before_write(source, keys, order_by_col)
    elif not unique_keys and not repeated_keys(source, keys).isEmpty():
        raise ValueError(f"several source rows share a key of table {name}; reduce them to one first")
    target = spark.table(name)
    if partition_col:
        source = source.withColumn(partition_col, F.expr(partition_expr))
        target = touched_partitions(target, source, partition_col)
    merged = upsert(target, source, keys, with_action=True, **merge_options)
    if partition_col:
        merged = merged.hint("rebalance", partition_col)
    path = run_folder(spark, "merge")
    merged.write.parquet(path)
    merged = spark.read.parquet(path)
    if write:
        table_cols = spark.table(name).columns
        evolved = [c for c in merged.columns if c not in table_cols and c != ACTION]
        if evolved:
            _add_columns(spark, name, merged.drop(ACTION))
        if partition_col:
            write_partition_overwrite(merged.drop(ACTION).hint("rebalance", partition_col), name)
        elif not is_partitioned(spark, name) and set(_types(spark.table(name))) <= set(_types(merged)):
            _point_table(spark, name, path)
        else:
            replace_rows(merged.drop(ACTION), name, staged=True)
    return merged


def table_copy(
    spark: SparkSession,
    source: str,
    target: str,
    properties: Mapping[str, str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Copy a table into a new, independent table (its own files) with properties."""
    text = f"CREATE TABLE {target} USING parquet"
    if location:
        text += f" LOCATION {sql_string(location)}"
    if properties:
        text += " TBLPROPERTIES (" + ", ".join(
            f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items()
        ) + ")"
    reserved = bool(properties) and any(k.lower() in RESERVED_PROPERTIES for k in properties)
    flag = "spark.sql.legacy.notReserveProperties"
    before = spark.conf.get(flag, "false")
    if reserved:
        # Spark reserves names such as "owner"; keep them as ordinary properties here.
        spark.conf.set(flag, "true")
    try:
        spark.sql(text + f" AS SELECT * FROM {source}")
    finally:
        spark.conf.set(flag, before)
    return spark.table(target)


def json_export(
    df: DataFrame,
    base_dir: str,
    name: str,
    add_timestamp: bool = True,
    now: dt.datetime | None = None,
    compression: str = "none",
) -> str:
    """Write a frame as JSON lines into ``<base_dir>/<name>[_<yyyyMMddTHHmmss>]``.

    Timestamps keep microseconds and NULL fields are written as ``null``.  ``compression``
    (such as ``gzip``) saves most of the space, as every line repeats the column names; a
    compressed file is read by one task, so none holds more than a million lines.  Returns
    the folder written.
    """
    folder = f"{base_dir.rstrip('/')}/{name}"
    if add_timestamp:
        moment = now or dt.datetime.now(dt.timezone.utc)
        folder += "_" + moment.strftime("%Y%m%dT%H%M%S")
    (
        df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("ignoreNullFields", "false")
        .option("compression", compression)
        .option("maxRecordsPerFile", 0 if compression == "none" else 1_000_000)
        .mode("errorifexists")
        .json(folder)
    )
    return folder


def licensed_view(
    spark: SparkSession,
    source: str,
    view: str,
    license_text: str | None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish a table as a view of all its columns plus a constant ``license`` column.

    The view carries the source table's comment and tags; ``properties`` may override a tag.
    A missing licence is NULL.
    """
    comment = table_comment(spark, source)
    properties = {TAG_PREFIX + tag: value for tag, value in table_tags(spark, source).items()} | dict(properties or {})
    text = f"CREATE OR REPLACE VIEW {view}"
    if comment is not None:
        text += f" COMMENT {sql_string(comment)}"
    if properties:
        text += " TBLPROPERTIES (" + ", ".join(
            f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items()
        ) + ")"
    lic = "CAST(NULL AS STRING)" if license_text is None else sql_string(license_text)
    spark.sql(f"{text} AS SELECT *, {lic} AS license FROM {source}")
    return spark.table(view)
