"""Data-dictionary sync and drift: column comments and tags declared in a file versus
those documented in a column-metadata table.

An entry is keyed by (catalog, schema, table, column, tag key); a NULL tag key means
the line carries no tag.  Among lines with one key the greatest line number wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import AUDIT_COLUMNS
from tablewright.operators.dedup import dedup_latest

COLUMN_KEY = ("catalog_name", "schema_name", "table_name", "column_name")
TEXT_FIELDS = ("column_comment", "proposed_tag_key", "proposed_tag_value")


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a pipe-delimited dictionary file with a header; doubled quotes escape quotes.

    ``line_no`` numbers the data lines in file order (ids rise with the file offset, so
    a later line always has a greater number), which is all that "later lines win"
    needs.
    """
    raw = (
        spark.read.option("header", "true").option("sep", "|").option("quote", '"')
        .option("escape", '"').option("mode", "FAILFAST")
        .schema(DICTIONARY_FILE_SCHEMA)
        .csv(path)
    )
    return raw.withColumn("line_no", F.monotonically_increasing_id() + 1)


# Columns of a data-dictionary file, in file order.
DICTIONARY_FILE_SCHEMA = (
    "catalog_name string, schema_name string, table_name string, column_name string, "
    "column_comment string, proposed_tag_key string, proposed_tag_value string"
)


def reduce_entries(entries: DataFrame) -> DataFrame:
    """Empty text becomes NULL; one entry per key, the greatest ``line_no`` winning."""
    cleaned = entries.select(
        *[
            F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c)
            if c in TEXT_FIELDS or c in COLUMN_KEY
            else F.col(c)
            for c in entries.columns
        ]
    )
    return dedup_latest(cleaned, list(COLUMN_KEY) + ["proposed_tag_key"], ["line_no"])


def dictionary_sync(entries: DataFrame, metadata: DataFrame) -> DataFrame:
    """Upsert comments and tags from dictionary entries into the column-metadata table.

    A key in both takes the entry's comment and tag value; a key only in the entries is
    inserted; a key only in the table is kept.  Returns the table afterwards.
    """
    src = reduce_entries(entries).select(
        *COLUMN_KEY,
        F.col("proposed_tag_key").alias("tag_key"),
        F.col("column_comment").alias("__comment"),
        F.col("proposed_tag_value").alias("__tag_value"),
        F.lit(True).alias("__s"),
    )
    keys = list(COLUMN_KEY) + ["tag_key"]
    tgt = metadata.withColumn("__t", F.lit(True))
    cond = reduce(lambda a, b: a & b, [tgt[k].eqNullSafe(src[k]) for k in keys])
    joined = tgt.join(src, cond, "full_outer")
    from_src = joined["__s"].isNotNull()
    out = [
        F.when(joined["__t"].isNotNull(), tgt[k]).otherwise(src[k]).alias(k) for k in keys
    ]
    result = joined.select(
        *out,
        F.when(from_src, F.col("__comment")).otherwise(tgt["column_comment"]).alias("column_comment"),
        F.when(from_src, F.col("__tag_value")).otherwise(tgt["tag_value"]).alias("tag_value"),
    )
    return result.select(*metadata.columns)


def _blank_to_null(c: str):
    return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))


def dictionary_drift(
    entries: DataFrame, metadata: DataFrame, audit_columns: Sequence[str] = AUDIT_COLUMNS
) -> DataFrame:
    """Differences between declared and documented comments and tags.

    Rows ``(catalog_name, schema_name, table_name, column_name, item, change,
    declared_value, current_value)``:

    * item ``comment``: ``add`` / ``change`` / ``remove`` when only the declaration, both
      (different), or only the documentation has a comment (NULL equals empty);
    * item ``tag:<k>``: ``add`` when declared and not documented, ``change`` when the
      values differ, ``remove`` when documented while the declaration tags the column
      but not with ``k``;
    * item ``column``, change ``undocumented``: a documented, non-audit column with a
      comment on neither side while another column of its table has one.
    """
    ck = list(COLUMN_KEY)
    declared = reduce_entries(entries)
    d_comments = (
        declared.where(F.col("column_comment").isNotNull())
        .groupBy(*ck)
        .agg(F.max_by("column_comment", "line_no").alias("declared_value"))
    )
    c_comments = (
        metadata.withColumn("__c", _blank_to_null("column_comment"))
        .where(F.col("__c").isNotNull())
        .groupBy(*ck)
        .agg(F.max("__c").alias("current_value"))
    )
    comments = d_comments.join(c_comments, ck, "full_outer").select(
        *ck,
        F.lit("comment").alias("item"),
        F.when(F.col("current_value").isNull(), F.lit("add"))
        .when(F.col("declared_value").isNull(), F.lit("remove"))
        .when(F.col("declared_value") != F.col("current_value"), F.lit("change"))
        .alias("change"),
        "declared_value",
        "current_value",
    ).where(F.col("change").isNotNull())

    d_tags = declared.where(F.col("proposed_tag_key").isNotNull()).select(
        *ck, F.col("proposed_tag_key").alias("tag_key"), F.col("proposed_tag_value").alias("declared_value"),
        F.lit(True).alias("__d"),
    )
    c_tags = metadata.where(F.col("tag_key").isNotNull()).groupBy(*ck, "tag_key").agg(
        F.max("tag_value").alias("current_value")
    ).withColumn("__c", F.lit(True))
    tagged_cols = d_tags.select(*ck).distinct().withColumn("__has_declared_tags", F.lit(True))
    tags = (
        d_tags.join(c_tags, ck + ["tag_key"], "full_outer")
        .join(tagged_cols, ck, "left")
        .select(
            *ck,
            F.concat(F.lit("tag:"), F.col("tag_key")).alias("item"),
            F.when(F.col("__c").isNull(), F.lit("add"))
            .when(F.col("__d").isNull() & F.col("__has_declared_tags").isNotNull(), F.lit("remove"))
            .when(F.col("__d").isNotNull() & ~F.col("declared_value").eqNullSafe(F.col("current_value")), F.lit("change"))
            .alias("change"),
            "declared_value",
            "current_value",
        )
        .where(F.col("change").isNotNull())
    )

    table_key = ck[:3]
    commented = d_comments.select(*ck).unionByName(c_comments.select(*ck)).distinct()
    tables_with_comments = commented.select(*table_key).distinct()
    current_cols = metadata.select(*ck).distinct().where(~F.col("column_name").isin(list(audit_columns)))
    undocumented = (
        current_cols.join(commented, ck, "left_anti")
        .join(tables_with_comments, table_key, "left_semi")
        .select(
            *ck,
            F.lit("column").alias("item"),
            F.lit("undocumented").alias("change"),
            F.lit(None).cast("string").alias("declared_value"),
            F.lit(None).cast("string").alias("current_value"),
        )
    )
    return comments.unionByName(tags).unionByName(undocumented)
