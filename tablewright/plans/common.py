"""Shared pieces of the curve-data jobs: table names, keys, run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

# Run time and user stamped by the loads; fixed so that reruns and replays write the
# same values.
RUN_TIME = dt.datetime(2027, 1, 1, tzinfo=UTC)
RUN_USER = "loader"

# Version key of a curve point and the order that decides its latest version:
# newest update, then newest arrival, greatest file name, greatest value.
POINT_KEY = ("curve_name", "tag", "issued_at", "delivery_start")
POINT_ORDER = ("updated_at", "ingested_at", "source_file", "value")
POINT_COLUMNS = (
    "curve_name", "tag", "issued_at", "delivery_start", "frequency", "value", "unit",
    "updated_at", "ingested_at", "source_file",
)
POINT_SCHEMA = (
    "curve_name string, tag string, issued_at timestamp, delivery_start timestamp, "
    "frequency string, value double, unit string, updated_at timestamp, "
    "ingested_at timestamp, source_file string"
)

# Business key of a catalogue curve, its compared attributes and the feed's tie-break.
CATALOG_KEY = ("vendor", "curve_name")
CATALOG_ATTRIBUTES = (
    "curve_type", "frequency", "unit", "commodity", "country", "region", "time_zone", "description",
)
FEED_ORDER = ("valid_from", "updated_at", "unit", "commodity", "country", "region", "time_zone", "description")

# Where the curve tables are checked: schema and table names of the quality rules.
QUALITY_SCHEMA = "market_curves"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landed Parquet tables from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def prepare_session(spark: SparkSession) -> None:
    """Jobs compute calendar dates in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
