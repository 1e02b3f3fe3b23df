"""Curve-point jobs: version handling, quality checks, standardisation and exports over
``curve_points``, the largest table (vendor curve values as landed).

Curve points are skewed: one curve holds about a tenth of all rows.  Every per-key step
here groups by the full version key (curve, tag, issue time, delivery start), and the
latest-version step is a partial aggregate, so the hot curve never lands on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.keys import surrogate_key
from tablewright.functions.lookup import map_values
from tablewright.functions.zones import hours_in_day, local_time
from tablewright.operators.dedup import dedup_latest, late_arrivals
from tablewright.operators.mapping import apply_reference_groups, load_rules, lookup_by_rules
from tablewright.operators.profile import profile_columns
from tablewright.operators.quality import (
    METRICS_SCHEMA,
    QUARANTINE_SCHEMA,
    Alert,
    append_if_present,
    alert_summary,
    check_and_split,
    collect_rules,
    flag_rules,
    quality_metrics,
    quarantine_rows,
    rules_for_table,
    valid_rows,
)
from tablewright.operators.relational import join_on_keys
from tablewright.operators.sqltext import sql_transform, transform_chain
from tablewright.operators.timeseries import interpolate_linear, missing_hours, series_frequency
from tablewright.plans.common import (
    POINT_COLUMNS,
    POINT_KEY,
    POINT_ORDER,
    POINT_SCHEMA,
    QUALITY_SCHEMA,
    RUN_TIME,
    RUN_USER,
    UTC,
    prepare_session,
    read,
)
from tablewright.sinks.revisions import RevisionHistory, create_history, load_revisions
from tablewright.sinks.tables import (
    TableSpec,
    create_table,
    json_export,
    licensed_view,
    spec_from_frame,
    stage,
    table_copy,
    write_append,
)
from tablewright.sources.tables import lookback_scan
from tablewright.workspace import run_database, run_folder

POINTS_TABLE = "curve_points"


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, POINTS_TABLE)


def latest_points(df: DataFrame) -> DataFrame:
    """One row per version key: newest ``updated_at`` (NULL oldest), then newest arrival,
    greatest file name, greatest value (NULL last, NaN above every number)."""
    return dedup_latest(df, POINT_KEY, POINT_ORDER)


def curve_points_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the newest version of each curve point."""
    return latest_points(points(spark, data_dir))


def curve_points_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after a newer version of the same point had already landed."""
    return late_arrivals(points(spark, data_dir), POINT_KEY, "ingested_at", "updated_at")


def curve_points_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with ``point_key``, a deterministic 60-bit key of its version key."""
    return surrogate_key(points(spark, data_dir), POINT_KEY, "point_key")


# A stored extract: points of one curve delivered from a given instant on.
EXTRACT_SQL = (
    "select curve_name, tag, issued_at, delivery_start, value, updated_at from curve_points "
    "where curve_name = $curve and delivery_start >= {from_ts}"
)
EXTRACT_PARAMS = {"curve": "eu.pwr.spot.price.fc.h", "from_ts": dt.datetime(2026, 12, 1, tzinfo=UTC)}


def curve_points_parameterized_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored extract with its placeholders bound to parameter values."""
    prepare_session(spark)
    return sql_transform(spark, EXTRACT_SQL, EXTRACT_PARAMS, {POINTS_TABLE: points(spark, data_dir)})


# The configured chain: drop missing values, add the delivery date, rename, drop lineage.
TRANSFORM_CHAIN = (
    ("filter_rows", {"predicate": "value IS NOT NULL"}),
    ("add_missing_columns", {"column_definitions": {"delivery_date": "to_date(delivery_start)"}}),
    ("rename_columns", {"input_col": "value", "output_col": "price"}),
    ("drop_columns", {"columns": ["source_file"]}),
)


def curve_points_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the configured list of named transforms to curve points."""
    prepare_session(spark)
    return transform_chain(points(spark, data_dir), TRANSFORM_CHAIN)


def curve_points_enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach curve id, vendor, commodity and country from the catalogue by exact name.

    The catalogue side is left to adaptive execution: broadcast when its measured size
    is under the broadcast threshold, else a sort-merge join whose skewed partition (the
    hot curve) is split by the adaptive skew-join handling.
    """
    catalog = read(spark, data_dir, "curves").select("curve_name", "curve_id", "vendor", "commodity", "country")
    return join_on_keys(points(spark, data_dir), catalog, "curve_name", "inner")


def curve_points_target_from_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an empty table partitioned by delivery date from the points frame's schema,
    recording its primary keys; creating it again changes nothing."""
    prepare_session(spark)
    db, _ = run_database(spark, "points_target")
    spec, _frame = spec_from_frame(
        points(spark, data_dir), f"{db}.curve_points_target", keys=POINT_KEY,
        partition_cols={"delivery_date": "to_date(delivery_start)"},
    )
    create_table(spark, spec)
    create_table(spark, spec)
    return spark.table(spec.name)


def selected_rules(spark: SparkSession, data_dir: str, table: str = POINTS_TABLE):
    return collect_rules(rules_for_table(read(spark, data_dir, "quality_rules"), QUALITY_SCHEMA, table))


def curve_points_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled quality rules that apply to the curve points table."""
    return rules_for_table(read(spark, data_dir, "quality_rules"), QUALITY_SCHEMA, POINTS_TABLE)


def curve_points_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with the names of the error and warning rules it fails."""
    return check_and_split(points(spark, data_dir), selected_rules(spark, data_dir))


def curve_points_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing counts per selected rule, appended to a metrics table."""
    prepare_session(spark)
    metrics = quality_metrics(points(spark, data_dir), selected_rules(spark, data_dir), QUALITY_SCHEMA,
                              POINTS_TABLE, RUN_TIME, RUN_USER)
    db, _ = run_database(spark, "points_metrics")
    metrics.write.saveAsTable(f"{db}.dq_metrics")
    return spark.table(f"{db}.dq_metrics")


def curve_points_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing points as JSON with their failed rules, appended to a quarantine table."""
    prepare_session(spark)
    checked = check_and_split(points(spark, data_dir), selected_rules(spark, data_dir))
    db, _ = run_database(spark, "points_quarantine")
    quarantine_rows(checked, QUALITY_SCHEMA, POINTS_TABLE, RUN_TIME, RUN_USER).write.saveAsTable(
        f"{db}.dq_quarantine"
    )
    return spark.table(f"{db}.dq_quarantine")


def quality_gate(
    df: DataFrame,
    rules,
    metrics_table: str | None = None,
    quarantine_table: str | None = None,
    table: str = POINTS_TABLE,
) -> DataFrame:
    """Evaluate the rules once (the rows are staged with their pass flags, from which
    everything else is derived), append per-rule metrics and failing rows to their tables (a missing
    table is skipped with a warning), and return the rows that fail no error rule.

    With no rules the input passes unchanged and nothing is written.
    """
    if not rules:
        return df
    flagged = stage(flag_rules(df, rules), "quality_checked")
    append_if_present(quality_metrics(flagged, rules, QUALITY_SCHEMA, table, RUN_TIME, RUN_USER), metrics_table)
    checked = check_and_split(flagged, rules)
    append_if_present(quarantine_rows(checked, QUALITY_SCHEMA, table, RUN_TIME, RUN_USER), quarantine_table)
    return valid_rows(checked)


def audit_tables(spark: SparkSession, job: str) -> tuple[str, str]:
    """Declare this run's quality metrics and quarantine tables."""
    db, _ = run_database(spark, job)
    metrics, quarantine = f"{db}.dq_metrics", f"{db}.dq_quarantine"
    create_table(spark, TableSpec(name=metrics, schema=METRICS_SCHEMA))
    create_table(spark, TableSpec(name=quarantine, schema=QUARANTINE_SCHEMA))
    return metrics, quarantine


def curve_points_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass on the points that fail no error rule, recording metrics and quarantine."""
    prepare_session(spark)
    metrics, quarantine = audit_tables(spark, "points_gate")
    return quality_gate(points(spark, data_dir), selected_rules(spark, data_dir), metrics, quarantine)


def curve_points_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver curve table: rows passing error rules, latest version per key, canonical
    units and trimmed upper-case frequency."""
    prepare_session(spark)
    metrics, quarantine = audit_tables(spark, "points_silver")
    db = metrics.split(".")[0]
    passed = quality_gate(points(spark, data_dir), selected_rules(spark, data_dir), metrics, quarantine)
    latest = latest_points(passed)
    rules = load_rules(read(spark, data_dir, "mapping_rules"), ["unit"])
    mapped = apply_reference_groups(latest, rules, ["unit"])
    silver = mapped.withColumn("frequency", F.upper(F.trim("frequency"))).select(
        "curve_name", "tag", "issued_at", "delivery_start", "frequency", "value", "unit", "updated_at", "source_file"
    )
    silver.write.saveAsTable(f"{db}.curve_points_silver")
    return spark.table(f"{db}.curve_points_silver")


def curve_points_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact null counts and approximate distinct counts for every column."""
    return profile_columns(points(spark, data_dir))


# Raw frequency codes and their canonical form (exact text keys).
FREQUENCY_CODES = {"h": "H", "d": "D", "15min": "15MIN", "hourly": "H", "daily": "D"}


def curve_points_frequency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with ``frequency_code`` translated through the fixed lookup."""
    return map_values(points(spark, data_dir), "frequency", "frequency_code", FREQUENCY_CODES)


# Alert queries over curve points: number, name and the rows they match.
POINT_ALERTS = (
    Alert(1, "null_value", POINTS_TABLE, "value IS NULL"),
    Alert(2, "negative_value", POINTS_TABLE, "value < 0"),
    Alert(3, "missing_delivery", POINTS_TABLE, "delivery_start IS NULL"),
)


def quality_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert: title, number of matching rows and up to five sample rows."""
    prepare_session(spark)
    return alert_summary(points(spark, data_dir), POINT_ALERTS, 5)


def curve_frequency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency labels each curve is delivered with."""
    return series_frequency(points(spark, data_dir))


def forecast_daily_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast series on a complete daily grid with linear interpolation, written
    to a table."""
    prepare_session(spark)
    daily = latest_points(points(spark, data_dir)).where(
        (F.col("frequency") == "D") & F.col("delivery_start").isNotNull()
    )
    filled = interpolate_linear(daily, ["curve_name", "tag", "issued_at"], "delivery_start", ["value"], 86_400)
    out = filled.select(
        "curve_name", "tag", "issued_at", "delivery_start", F.lit("D").alias("frequency"),
        "value", "interpolated_value",
    )
    db, _ = run_database(spark, "forecast_daily")
    out.write.saveAsTable(f"{db}.forecast_daily")
    return spark.table(f"{db}.forecast_daily")


def curve_points_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent copy of the points table (its own files) with a table property."""
    prepare_session(spark)
    db, folder = run_database(spark, "points_copy")
    source = f"{db}.curve_points"
    create_table(spark, TableSpec(name=source, schema=points(spark, data_dir).schema))
    write_append(points(spark, data_dir), source)
    return table_copy(spark, source, f"{db}.curve_points_copy", {"owner": "market_data"}, f"{folder}/copy")


def curve_points_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the points as compressed JSON lines into a time-stamped folder and read them back."""
    prepare_session(spark)
    folder = json_export(points(spark, data_dir), run_folder(spark, "export"), POINTS_TABLE, now=RUN_TIME, compression="gzip")
    return (
        spark.read.schema(POINT_SCHEMA)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(folder)
        .select(*POINT_COLUMNS)
    )


def curve_points_lookback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points delivered within two days (48 hours) of the latest delivery in the data."""
    return lookback_scan(points(spark, data_dir), "delivery_start", 2)


def curve_points_unit_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standard unit to every curve-point revision from thousands of equality rules."""
    revisions, rules = read(spark, data_dir, "point_revisions"), read(spark, data_dir, "unit_rules")
    return lookup_by_rules(revisions, rules, "unit", "standard_unit")


def forecast_day_ahead_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of every delivery as it was known at noon (UTC) on the day before.

    Evaluations that use it see no information that arrived later.
    """
    delivery = F.unix_seconds("delivery_start")
    midnight = delivery - F.pmod(delivery, F.lit(86_400))
    known = (
        points(spark, data_dir)
        .where("issued_at IS NOT NULL AND delivery_start IS NOT NULL")
        .select("curve_name", "tag", "delivery_start", F.timestamp_seconds(midnight - 43_200).alias("cutoff_at"),
                "issued_at", "updated_at", "ingested_at", "source_file", "value")
        .where("ingested_at <= cutoff_at")
    )
    order = ("issued_at", "updated_at", "ingested_at", "source_file", "value")
    return dedup_latest(known, ("curve_name", "tag", "delivery_start"), order).drop("source_file")


def hourly_actuals_gap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load request per unbroken gap in the hours of every hourly actual curve."""
    hourly = points(spark, data_dir).where(
        F.col("issued_at").isNull() & (F.upper(F.trim("frequency")) == "H") & F.col("value").isNotNull() & ~F.isnan("value")
    )
    return missing_hours(hourly, "curve_name", "delivery_start")


MARKET_ZONE = "Europe/Zurich"


def hourly_actuals_daily_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of hourly actual curves by local delivery day, published as a licensed view.

    A day lasts 23 or 25 hours when the clocks change, and the view says how many of its
    hours were delivered.  It inherits the comment and tags of the table it shows.
    """
    hourly = latest_points(points(spark, data_dir)).where(
        F.col("issued_at").isNull() & F.col("delivery_start").isNotNull() & (F.upper(F.trim("frequency")) == "H")
    )
    usable = F.when(~F.isnan("value"), F.col("value"))
    hour = F.when(usable.isNotNull(), F.floor(F.unix_seconds("delivery_start") / 3600))
    daily = hourly.groupBy("curve_name", "tag", F.to_date(local_time(F.col("delivery_start"), MARKET_ZONE)).alias("local_day")).agg(
        F.countDistinct(hour).alias("hours_delivered"), F.avg(usable).alias("mean_value")
    )
    daily = daily.select(
        "curve_name", "tag", "local_day", hours_in_day(F.col("local_day"), MARKET_ZONE).alias("hours_expected"),
        "hours_delivered", "mean_value",
    )
    db, _ = run_database(spark, "daily_actuals")
    spec, daily = spec_from_frame(
        daily, f"{db}.daily_actuals", keys=("curve_name", "tag", "local_day"),
        comment="Daily means of hourly actual values by local delivery day", tags={"domain": "market data", "zone": MARKET_ZONE},
    )
    create_table(spark, spec)
    write_append(daily, spec.name)
    return licensed_view(spark, spec.name, f"{db}.daily_actuals_published", "internal-use-only")


REVISION_PARTS_DAYS = 60


def curve_points_hot_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of every curve point's value, from its published revisions.

    The backlog is loaded first, then what arrived in the last 60 days, late revisions of
    older points among it.
    """
    revisions = read(spark, data_dir, "point_revisions")
    db, _ = run_database(spark, "point_history")
    history = RevisionHistory(f"{db}.point_revisions", f"{db}.point_versions", keys=POINT_KEY, tracked=("value",))
    create_history(spark, history, revisions.schema)
    newest = revisions.agg(F.max("ingested_at")).first()[0]
    if newest is not None:
        recent = F.col("ingested_at") > F.lit(newest - dt.timedelta(days=REVISION_PARTS_DAYS))
        load_revisions(revisions.where(~recent), history)
        load_revisions(revisions.where(recent), history)
    return spark.table(history.versions).select(*history.version_columns)
