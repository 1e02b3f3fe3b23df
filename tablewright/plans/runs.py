"""Model-run, load-request and payload jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.arrays import explode_array, unwrap_content, zip_arrays
from tablewright.functions.audit import time_literal, user_literal
from tablewright.functions.casts import cast_date_columns, cast_to_schema
from tablewright.functions.conversion import FAILED_COLUMNS, TextColumn, convert_text
from tablewright.functions.durations import add_iso_duration, iso_duration_between
from tablewright.functions.names import clean_staging_names, names_lower_case, names_pascal_case
from tablewright.functions.reshape import unpivot_columns
from tablewright.operators.dedup import dedup_latest
from tablewright.operators.relational import union_by_name
from tablewright.operators.timeseries import catchup_ranges, split_time_ranges
from tablewright.plans.common import RUN_TIME, RUN_USER, UTC, prepare_session, read
from tablewright.sinks.tables import TableSpec, create_table, upsert_table, write_append
from tablewright.sources.payloads import flatten_points, invalid_payloads
from tablewright.sources.tables import incremental_scan
from tablewright.workspace import run_database

# Acronyms kept whole when staging names are snake-cased.
NAME_ACRONYMS = ("ID", "UTC", "MW")


def staging_names_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-run columns with quotes stripped, unsafe characters replaced and names
    snake-cased, keeping the acronyms ID, UTC and MW whole."""
    return clean_staging_names(read(spark, data_dir, "model_runs"), NAME_ACRONYMS)


def gold_names_pascal_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned model-run columns renamed to Pascal case, audit columns left alone."""
    return names_pascal_case(staging_names_cleanup(spark, data_dir))


# Declared schema of conformed model runs.
MODEL_RUN_SCHEMA = "run_id string, series_key string, delivery_start_utc timestamp_ntz, value_mw decimal(18,4)"


def model_runs_conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model runs cast to the declared schema, keeping exactly its columns."""
    prepare_session(spark)
    return cast_to_schema(read(spark, data_dir, "model_runs"), MODEL_RUN_SCHEMA, select_target_columns=True)


MODEL_RUN_KEY = ("run_id", "series_key", "delivery_start_utc")
MODEL_RUN_ORDER = ("updated_at", "file_creation_utc", "value_mw")


def with_creation_stamp(df: DataFrame) -> DataFrame:
    """Add ``created_at`` and ``created_by`` for this run; the staged ``updated_at`` is data."""
    return df.withColumns(
        {"created_at": time_literal(RUN_TIME), "created_by": user_literal(RUN_USER)}
    )


def model_runs_table(spark: SparkSession, name: str, schema: T.StructType) -> str:
    """Create the bronze model-run table, partitioned by delivery month (derived from
    its key), so a load rewrites only the months it delivers to."""
    fields = T.StructType([*schema.fields, T.StructField("delivery_month", T.DateType())])
    create_table(spark, TableSpec(name=name, schema=fields, keys=MODEL_RUN_KEY, partition_cols=("delivery_month",)))
    return name


def load_model_runs(staged: DataFrame, table: str) -> DataFrame:
    """Load staged model runs into a bronze table: clean names, keep rows past the
    table's high-water mark on ``file_creation_utc``, stamp creation, keep the latest row
    per key and merge by key, never replacing a newer row.  Returns the merged rows with ``_action``."""
    spark = staged.sparkSession
    cleaned = clean_staging_names(staged, NAME_ACRONYMS)
    fresh = incremental_scan(cleaned, "file_creation_utc", target=spark.table(table))
    stamped = with_creation_stamp(fresh)
    latest = dedup_latest(stamped, MODEL_RUN_KEY, MODEL_RUN_ORDER)
    newer = F.struct(*[F.col(f"s.{c}") for c in MODEL_RUN_ORDER]) > F.struct(*[F.col(f"t.{c}") for c in MODEL_RUN_ORDER])
    return upsert_table(
        latest, table, MODEL_RUN_KEY, drop_duplicates=False, unique_keys=True, updated_columns=(), guard=newer,
        partition_col="delivery_month", partition_expr="trunc(delivery_start_utc, 'MM')",
    )


def model_runs_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of staged model runs into an initially empty bronze table."""
    prepare_session(spark)
    staged = read(spark, data_dir, "model_runs")
    schema = with_creation_stamp(clean_staging_names(staged, NAME_ACRONYMS)).schema
    db, _ = run_database(spark, "model_runs_bronze")
    name = model_runs_table(spark, f"{db}.model_runs", schema)
    load_model_runs(staged, name)
    return spark.table(name).drop("delivery_month")


LANDED_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LANDED_RUN_COLUMNS = (
    TextColumn("delivery_start_utc", "timestamp", time_format=LANDED_TIME),
    TextColumn("file_creation_utc", "timestamp", time_format=LANDED_TIME),
    TextColumn("updated_at", "timestamp", time_format=LANDED_TIME),
    TextColumn("value_mw", "double", unit=" MW"),
)


def landed_runs_tables(spark: SparkSession, table: str, quarantine: str) -> None:
    """Create the table of landed model runs, clustered by series and delivery, and its quarantine."""
    stamps = "created_at timestamp, created_by string"
    typed = ", ".join(f"{c.name} {c.data_type}" for c in LANDED_RUN_COLUMNS)
    text = ", ".join(f"{c.name} string" for c in LANDED_RUN_COLUMNS)
    schema = lambda columns: T.StructType.fromDDL(f"run_id string, series_key string, {columns}, {stamps}")
    create_table(spark, TableSpec(table, schema(typed), cluster_cols=("series_key", "delivery_start_utc")))
    create_table(spark, TableSpec(quarantine, schema(f"{text}, {FAILED_COLUMNS} array<string>")))


def load_landed_runs(landed: DataFrame, table: str, quarantine: str) -> None:
    """Load model runs that land as text: lower-case the names, convert times and values,
    stamp and append each distinct row.  Rows with text that doesn't convert go to the
    quarantine as they came, with the columns at fault.  Names that become equal are refused."""
    converted, failed = convert_text(names_lower_case(landed), LANDED_RUN_COLUMNS)
    write_append(with_creation_stamp(failed), quarantine)
    write_append(with_creation_stamp(converted.dropDuplicates()), table)


QUANTILES = ("p10", "p50", "p90")


def model_runs_quantile_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest p10, p50 and p90 of every run, series and delivery side by side."""
    prepare_session(spark)
    suffix = F.regexp_extract("series_key", rf"\.({'|'.join(QUANTILES)})\z", 1)
    runs = read(spark, data_dir, "model_runs").where(suffix != "")
    latest = dedup_latest(runs, MODEL_RUN_KEY, MODEL_RUN_ORDER)
    series = F.expr("left(series_key, length(series_key) - 4)").alias("series")
    return latest.groupBy("run_id", series, "delivery_start_utc").agg(
        *[F.max(F.when(suffix == q, F.col("value_mw"))).alias(q) for q in QUANTILES]
    )


def unify_forecasts(documents: DataFrame, quantiles: DataFrame) -> DataFrame:
    """One long table of forecasts that land as parallel arrays and as a column per quantile.

    ``documents`` have ``payload_id``, ``series``, ``member``, ``issued_at`` and, each in a
    ``content`` field, the arrays ``times`` and ``values``.  Each time gives a row; where
    values are fewer than times, the value is NULL.  ``quantiles`` are rows of
    ``model_runs_quantile_pivot``, each of which gives a row per quantile.
    """
    about = ["payload_id", "series", "member", "issued_at"]
    points = zip_arrays(unwrap_content(documents).where(F.size("times") > 0), "points")
    # Only the array survives being exploded, so its elements take the other columns along.
    packed = F.transform(
        F.slice("points", F.lit(1), F.size("times")),
        lambda p: F.struct(*about, p["times"].alias("value_at"), p["values"].alias("value")),
    )
    landed = explode_array(points.select(packed.alias("point")), "point").select(F.lit("payload").alias("source"), "_point.*")
    runs = unpivot_columns(quantiles.withColumnRenamed("delivery_start_utc", "value_at"), "member", "value", QUANTILES)
    both = union_by_name(landed, runs.withColumn("source", F.lit("model_run")), allow_missing_columns=True)
    return both.select("source", "payload_id", "run_id", "series", "member", "issued_at", "value_at", "value")


TODAY = RUN_TIME
CONFIGURED_START = dt.datetime(2026, 1, 1, tzinfo=UTC)


def curve_load_catchup_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load request, the range to download: explicit, full or delta."""
    prepare_session(spark)
    return catchup_ranges(
        read(spark, data_dir, "load_requests"), read(spark, data_dir, "curves"),
        read(spark, data_dir, "curve_points"), TODAY, CONFIGURED_START,
    )


def load_request_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each explicit request's range cut into numbered blocks of its width in days."""
    return split_time_ranges(
        read(spark, data_dir, "load_requests"), "from_date", "to_date", "block_width_days", keep=["request_id"]
    )


def load_request_window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's time plus its ISO-8601 look-back, NULL for unsupported forms."""
    prepare_session(spark)
    req = read(spark, data_dir, "load_requests")
    return req.select(
        "request_id", "requested_at", "lookback",
        add_iso_duration(F.col("requested_at"), F.col("lookback")).alias("window_end"),
    )


def load_requests_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column whose name contains ``_date`` cast to a date."""
    prepare_session(spark)
    return cast_date_columns(read(spark, data_dir, "load_requests"))


def payload_points_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of every forecast payload that parses."""
    return flatten_points(read(spark, data_dir, "series_payloads"))


FORECAST_KEY = ("curve_name", "tag", "issued_at", "value_at")
FORECAST_ORDER = ("received_at", "payload_id")
FORECAST_COLUMNS = ("curve_name", "tag", "issued_at", "value_at", "value", "payload_id", "received_at")


def forecast_points(payloads: DataFrame) -> DataFrame:
    """Points of the payloads with the payload's arrival, latest payload per point."""
    pts = flatten_points(payloads, keep=("payload_id", "tag", "issued_at", "curve_name", "received_at"))
    return dedup_latest(pts.select(*FORECAST_COLUMNS), FORECAST_KEY, FORECAST_ORDER)


def forecast_tables(spark: SparkSession, job: str) -> tuple[str, str]:
    """Create this run's forecast point table and payload quarantine table."""
    db, _ = run_database(spark, job)
    forecast = f"{db}.forecast_points"
    quarantine = f"{db}.payload_quarantine"
    spark.sql(
        f"CREATE TABLE {forecast} (curve_name string, tag string, issued_at timestamp, value_at timestamp, "
        "value double, payload_id bigint, received_at timestamp, value_month date) USING parquet "
        "PARTITIONED BY (value_month) TBLPROPERTIES ('primary_keys' = 'curve_name,tag,issued_at,value_at')"
    )
    spark.sql(f"CREATE TABLE {quarantine} (payload_id bigint, payload string) USING parquet")
    return forecast, quarantine


def ingest_payloads(payloads: DataFrame, forecast: str, quarantine: str) -> None:
    """Quarantine payloads that are not valid JSON and upsert the points of the others,
    a stored point being replaced only by one from a later (or equally late but greater)
    payload."""
    spark = payloads.sparkSession
    bad = invalid_payloads(payloads).select("payload_id", "payload")
    known = spark.table(quarantine).select("payload_id")
    write_append(bad.join(known, "payload_id", "left_anti"), quarantine)
    newer = F.struct(F.col("s.received_at"), F.col("s.payload_id")) > F.struct(
        F.col("t.received_at"), F.col("t.payload_id")
    )
    upsert_table(
        forecast_points(payloads), forecast, FORECAST_KEY, drop_duplicates=False, unique_keys=True, smart_update=False,
        guard=newer, ignore_columns=(), created_columns=(), updated_columns=(),
        partition_col="value_month", partition_expr="trunc(value_at, 'MM')",
    )


def payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forecast payloads into the forecast point table, quarantining invalid ones."""
    prepare_session(spark)
    forecast, quarantine = forecast_tables(spark, "payload_ingest")
    ingest_payloads(read(spark, data_dir, "series_payloads"), forecast, quarantine)
    return spark.table(forecast).select(*FORECAST_COLUMNS)


def payload_ensemble_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean, range and quantiles of the members of each ensemble forecast, per point in time.

    Members are told apart by their tag; points without a tag or a usable value don't count.
    """
    members = payload_ingest(spark, data_dir).where("tag IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)")
    bands = members.groupBy("curve_name", "issued_at", "value_at").agg(
        F.count("*").alias("members"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.percentile("value", [0.1, 0.5, 0.9]).alias("q"),
    )
    quantiles = [F.col("q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))]
    return bands.select(*[c for c in bands.columns if c != "q"], *quantiles)


def payload_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue-to-receipt time of each payload as an ISO-8601 duration in one unit."""
    p = read(spark, data_dir, "series_payloads").select("payload_id", "issued_at", "received_at")
    return iso_duration_between(p, "issued_at", "received_at", "latency")

