"""Curve-catalogue jobs: merge the incoming catalogue feed into the catalogue, keep its
history, standardise its spellings, and publish it.

Each job reads the landed ``curves`` and ``curve_feed`` tables from ``data_dir``, loads
the catalogue into a table of its own run (under the session's checkpoint folder) and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.reshape import unpivot_columns
from tablewright.operators.dedup import distinct_keys, dedup_latest
from tablewright.operators.history import initial_history, scd2_merge
from tablewright.operators.mapping import apply_reference_groups, load_rules
from tablewright.operators.merge import assign_identity, new_key_rows
from tablewright.operators.quality import Constraint, collect_rules, constraint_violations, rules_for_table
from tablewright.plans.points import audit_tables, quality_gate
from tablewright.plans.common import (
    CATALOG_ATTRIBUTES,
    CATALOG_KEY,
    FEED_ORDER,
    QUALITY_SCHEMA,
    RUN_TIME,
    RUN_USER,
    prepare_session,
    read,
)
from tablewright.sinks.tables import (
    TableSpec,
    TableVersions,
    create_table,
    licensed_view,
    replace_rows,
    stage,
    upsert_table,
    write_append,
    write_insert_overwrite,
    write_overwrite,
)
from tablewright.sources.tables import high_water_mark
from tablewright.workspace import run_database, run_folder

# Declared defaults of the catalogue's audit columns.
CATALOG_DEFAULTS = {
    "created_at": RUN_TIME,
    "created_by": RUN_USER,
    "updated_at": RUN_TIME,
    "updated_by": RUN_USER,
}
UPDATE_DEFAULTS = {"updated_at": RUN_TIME, "updated_by": RUN_USER}
CATALOG_COMMENT = "Curve catalogue: one row per vendor curve"
LICENSE_TEXT = "internal-use-only"
MAPPING_GROUPS = ("unit", "commodity", "country", "region", "market_area", "price_flag")


def latest_feed(feed: DataFrame) -> DataFrame:
    """One feed record per business key: latest ``valid_from``, then newest ``updated_at``,
    then greatest attributes in column order (NULL lowest)."""
    return dedup_latest(feed, CATALOG_KEY, FEED_ORDER)


def catalog_table(spark: SparkSession, curves: DataFrame, job: str, partition_cols: tuple[str, ...] = ()) -> str:
    """Create this run's catalogue table with its declared defaults and load ``curves``."""
    db, _ = run_database(spark, job)
    name = f"{db}.curves"
    spec = TableSpec(
        name=name, schema=curves.schema, keys=CATALOG_KEY, partition_cols=partition_cols,
        comment=CATALOG_COMMENT, defaults=CATALOG_DEFAULTS,
    )
    create_table(spark, spec)
    write_append(curves, name)
    return name


def _merge_feed(spark: SparkSession, data_dir: str, job: str, source=None, **options) -> DataFrame:
    prepare_session(spark)
    curves = read(spark, data_dir, "curves")
    name = catalog_table(spark, curves, job)
    if source is None:
        source = latest_feed(read(spark, data_dir, "curve_feed"))
    return upsert_table(
        source, name, CATALOG_KEY, drop_duplicates=False, unique_keys=True,
        insert_defaults=CATALOG_DEFAULTS, update_defaults=UPDATE_DEFAULTS, **options,
    )


def curve_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deduplicated feed into the catalogue, touching only changed rows and
    keeping creation stamps; the table afterwards with ``_action`` per key."""
    return _merge_feed(spark, data_dir, "catalog_upsert")


def curve_catalog_upsert_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`curve_catalog_upsert`, but every matched row is rewritten."""
    return _merge_feed(spark, data_dir, "catalog_upsert_all", smart_update=False)


def curve_catalog_upsert_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`curve_catalog_upsert`, updating a changed row only when the incoming
    record is newer than the stored one."""
    return _merge_feed(spark, data_dir, "catalog_upsert_guarded", guard="s.updated_at > t.updated_at")


def curve_catalog_upsert_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and add its new ``resolution_minutes`` column to the catalogue."""
    prepare_session(spark)
    source = latest_feed(read(spark, data_dir, "curve_feed")).drop("valid_from")
    return _merge_feed(spark, data_dir, "catalog_upsert_evolve", source=source, schema_evolution=True)


def curve_catalog_gated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed against its quality rules, record metrics and quarantined records,
    and merge the records that fail no error rule into the catalogue."""
    prepare_session(spark)
    feed = read(spark, data_dir, "curve_feed")
    rules = collect_rules(rules_for_table(read(spark, data_dir, "quality_rules"), QUALITY_SCHEMA, "curve_feed"))
    metrics, quarantine = audit_tables(spark, "catalog_gate_audit")
    feed = quality_gate(feed, rules, metrics, quarantine, table="curve_feed")
    return _merge_feed(spark, data_dir, "catalog_gated_upsert", source=latest_feed(feed))


def curve_feed_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue keys that the feed delivers more than once: how many rows, how many of
    them differ, and whether the catalogue has the key.  The feed is merged as it is only
    when there are none."""
    prepare_session(spark)
    feed, curves = read(spark, data_dir, "curve_feed"), read(spark, data_dir, "curves")
    records = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__n"))
    repeated = records.groupBy(*CATALOG_KEY).agg(
        F.sum("__n").alias("feed_rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where("feed_rows > 1").alias("r")
    known = curves.select(*CATALOG_KEY).distinct().withColumn("__known", F.lit(True)).alias("c")
    same = F.expr(" and ".join(f"r.{k} <=> c.{k}" for k in CATALOG_KEY))
    conflicts = stage(repeated.join(known, same, "left").select(
        "r.*", F.col("__known").isNotNull().alias("in_catalogue")
    ), "merge_conflicts")
    if conflicts.isEmpty():
        name = catalog_table(spark, curves, "unreduced_merge")
        upsert_table(feed, name, CATALOG_KEY, drop_duplicates=False, insert_defaults=CATALOG_DEFAULTS, update_defaults=UPDATE_DEFAULTS)
    return conflicts


def curve_catalog_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed records whose key (plain equality) is not yet in the catalogue."""
    prepare_session(spark)
    curves = read(spark, data_dir, "curves")
    feed = read(spark, data_dir, "curve_feed")
    name = catalog_table(spark, curves, "catalog_insert_new")
    write_append(new_key_rows(spark.table(name), feed, CATALOG_KEY, insert_defaults=CATALOG_DEFAULTS), name)
    return spark.table(name)


def curve_catalog_assign_table_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, then give inserted rows identities continuing the table's sequence."""
    merged = curve_catalog_upsert(spark, data_dir)
    top = high_water_mark(read(spark, data_dir, "curves"), "table_id")
    return assign_identity(merged, "table_id", top)


def curve_feed_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct business key of the feed."""
    return distinct_keys(read(spark, data_dir, "curve_feed"), CATALOG_KEY)


def _history_table(spark: SparkSession, history: DataFrame, job: str) -> str:
    db, _ = run_database(spark, job)
    name = f"{db}.curve_history"
    create_table(spark, TableSpec(name=name, schema=history.schema, keys=CATALOG_KEY + ("valid_from",)))
    write_append(history, name)
    return name


def curve_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of catalogue attributes after applying the whole feed."""
    prepare_session(spark)
    start = initial_history(read(spark, data_dir, "curves"), CATALOG_KEY, CATALOG_ATTRIBUTES)
    history = scd2_merge(start, read(spark, data_dir, "curve_feed"), CATALOG_KEY, CATALOG_ATTRIBUTES)
    name = _history_table(spark, stage(history, "history"), "catalog_history")
    return spark.table(name)


# Changes of a day, at most, that may all be of one curve and still be walked by one task.
SMALL_BATCH = 100_000


def curve_catalog_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history by applying the feed one UTC day of ``valid_from`` at a time,
    replacing the history table's rows after each day (each day's merge reads the table
    the previous day left, so the lineage never grows)."""
    prepare_session(spark)
    feed = read(spark, data_dir, "curve_feed").withColumn("__day", F.to_date("valid_from"))
    start = initial_history(read(spark, data_dir, "curves"), CATALOG_KEY, CATALOG_ATTRIBUTES)
    name = _history_table(spark, start, "catalog_history_backfill")
    versions = TableVersions(spark)
    for day, changes in feed.groupBy("__day").count().orderBy("__day").collect():
        batch = feed.where(F.col("__day").eqNullSafe(F.lit(day))).drop("__day")
        buckets = {"bucket_seconds": None} if changes <= SMALL_BATCH else {}
        versions.wrote(replace_rows(scd2_merge(spark.table(name), batch, CATALOG_KEY, CATALOG_ATTRIBUTES, **buckets), name))
    return spark.table(name)


def curves_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per curve and descriptive attribute (unit, commodity, country, region,
    time_zone), NULL values kept."""
    curves = read(spark, data_dir, "curves").select(
        "curve_id", "vendor", "curve_name", "unit", "commodity", "country", "region", "time_zone"
    )
    return unpivot_columns(curves, "attribute", "value", ["unit", "commodity", "country", "region", "time_zone"])


def curves_unit_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite unit spellings with the active rules of the unit mapping group."""
    rules = load_rules(read(spark, data_dir, "mapping_rules"), ["unit"])
    return apply_reference_groups(read(spark, data_dir, "curves"), rules, ["unit"])


def curves_market_area_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``market_area`` from the active enrichment rules of its mapping group."""
    rules = load_rules(read(spark, data_dir, "mapping_rules"), ["market_area"])
    return apply_reference_groups(read(spark, data_dir, "curves"), rules, ["market_area"])


def curve_catalog_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mapping groups in turn and write the standardised catalogue."""
    prepare_session(spark)
    rules = load_rules(read(spark, data_dir, "mapping_rules"), MAPPING_GROUPS)
    out = apply_reference_groups(read(spark, data_dir, "curves"), rules, MAPPING_GROUPS)
    path = run_folder(spark, "catalog_standardized")
    out.write.parquet(path)
    return spark.read.parquet(path)


# Declared constraints of the catalogue: key, required columns and value checks.
CATALOG_CONSTRAINTS = (
    Constraint("pk_not_null", "not_null", ("curve_id",)),
    Constraint("pk_unique", "unique", ("curve_id",)),
    Constraint("name_not_null", "not_null", ("curve_name",)),
    Constraint("audit_not_null", "not_null", ("created_at", "created_by", "updated_at", "updated_by")),
    Constraint("curve_type_check", "check", sql="curve_type IN ('FORECAST', 'TAGGED', 'ACTUAL')"),
    Constraint("frequency_check", "check", sql="frequency IN ('H', 'D', '15MIN')"),
)


def curves_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the catalogue's declared constraints in a merge result, per
    constraint.  The catalogue is only written when all are zero."""
    prepare_session(spark)
    name = catalog_table(spark, read(spark, data_dir, "curves"), "constraint_check")
    return checked_merge(latest_feed(read(spark, data_dir, "curve_feed")), name)


def checked_merge(feed: DataFrame, name: str) -> DataFrame:
    """Merge a feed into the catalogue table unless the result violates a constraint.

    Returns the violating rows per constraint; with any, the table stays as it is.
    """
    merged = upsert_table(
        feed, name, CATALOG_KEY, drop_duplicates=False, unique_keys=True, write=False,
        insert_defaults=CATALOG_DEFAULTS, update_defaults=UPDATE_DEFAULTS,
    ).drop("_action")
    violations = stage(constraint_violations(merged, CATALOG_CONSTRAINTS), "constraint_violations")
    if violations.where("violating_rows <> 0").isEmpty():
        replace_rows(merged, name, staged=True)
    return violations


INSERT_COLUMNS = (
    "vendor", "curve_name", "curve_type", "frequency", "unit", "commodity", "country", "region",
    "time_zone", "description", "updated_at", "updated_by",
)


def curves_insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the catalogue's rows with the latest feed records through a column list;
    omitted columns take their declared default, else NULL."""
    prepare_session(spark)
    name = catalog_table(spark, read(spark, data_dir, "curves"), "catalog_insert_overwrite")
    write_insert_overwrite(latest_feed(read(spark, data_dir, "curve_feed")), name, INSERT_COLUMNS)
    return spark.table(name)


def curve_catalog_append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw feed to the catalogue, adding the feed's new columns to the table."""
    prepare_session(spark)
    name = catalog_table(spark, read(spark, data_dir, "curves"), "catalog_append_evolve")
    write_append(read(spark, data_dir, "curve_feed"), name, schema_evolution=True)
    return spark.table(name)


def declared_curves_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalogue from its declaration if absent (partitioned by curve type,
    commented, with audit defaults), load it, then merge the feed with the declared keys."""
    prepare_session(spark)
    curves = read(spark, data_dir, "curves")
    db, _ = run_database(spark, "declared_curves")
    name = f"{db}.curves"
    spec = TableSpec(
        name=name, schema=curves.schema, keys=CATALOG_KEY, partition_cols=("curve_type",),
        comment=CATALOG_COMMENT, defaults=CATALOG_DEFAULTS,
    )
    if not spec.keys:
        raise ValueError("the catalogue declares no keys")
    if create_table(spark, spec):
        write_append(curves, name)
    upsert_table(
        latest_feed(read(spark, data_dir, "curve_feed")), name, None, drop_duplicates=False, unique_keys=True,
        insert_defaults=CATALOG_DEFAULTS, update_defaults=UPDATE_DEFAULTS,
    )
    return spark.table(name).select(*curves.columns)


def curves_licensed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue as a view with a constant licence column and its comment."""
    prepare_session(spark)
    name = catalog_table(spark, read(spark, data_dir, "curves"), "catalog_view")
    return licensed_view(spark, name, name + "_licensed", LICENSE_TEXT)


def curves_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the catalogue's rows with its unit-standardised version (same schema)."""
    prepare_session(spark)
    name = catalog_table(spark, read(spark, data_dir, "curves"), "catalog_overwrite")
    rules = load_rules(read(spark, data_dir, "mapping_rules"), ["unit"])
    frame = apply_reference_groups(spark.table(name), rules, ["unit"])
    write_overwrite(frame, name)
    return spark.table(name)
