"""Data-quality rules: select, evaluate, split, count and quarantine.

Rules are SQL boolean expressions kept as rows (true passes; false or NULL fails).  Each
has a severity: ``error`` rows leave the valid output, ``warn`` rows stay in it.  All
rules are evaluated in one projection over the input, so a single scan (plus one
shuffle per distinct window a rule uses) produces the flags for every rule; metrics are
then one aggregate over the flags, and quarantined rows one filter.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.audit import time_literal, user_literal
from tablewright.sinks.tables import quote, write_append

log = logging.getLogger(__name__)

ERROR, WARN = "error", "warn"
ERRORS, WARNINGS = "_errors", "_warnings"
_FLAG = "__dq_pass_"
_REPEATED = "__dq_repeated_"
# A rule that asks for columns to be unique together.
UNIQUE_RULE = re.compile(r"(?i)\s*count\(\s*[*1]\s*\)\s+over\s*\(\s*partition\s+by\s+(\w+(?:\s*,\s*\w+)*)\s*\)\s*=\s*1\s*")

# Timestamp text in quarantined JSON keeps microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class QualityRule:
    rule_id: int
    name: str
    sql: str
    severity: str = WARN


def rules_for_table(rules: DataFrame, schema: str, table: str) -> DataFrame:
    """The enabled rules of one table: schema and table names compared trimmed and
    case-insensitively, ``enabled`` true (NULL is not enabled).

    Returns ``rule_id, rule_name, rule_sql, severity``.
    """
    def norm(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    return rules.where(
        (norm("schema_name") == schema.strip().lower())
        & (norm("table_name") == table.strip().lower())
        & F.coalesce(F.col("enabled"), F.lit(False))
    ).select(
        "rule_id",
        "rule_name",
        "rule_sql",
        F.when(F.lower(F.trim(F.col("criticality"))) == ERROR, F.lit(ERROR)).otherwise(F.lit(WARN)).alias("severity"),
    )


def collect_rules(selected: DataFrame) -> list[QualityRule]:
    """Read selected rules (configuration, a few rows) in ``rule_id`` order."""
    return [
        QualityRule(int(r["rule_id"]), r["rule_name"], r["rule_sql"], r["severity"])
        for r in selected.orderBy("rule_id").collect()
    ]


def read_rules_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of rules, matching keys case-insensitively, as a rule table.

    Recognised keys: layer, schema, table, name, constraint, criticality, enabled.
    """
    raw = spark.read.option("multiLine", "true").json(path)
    lower = {c.lower(): c for c in raw.columns}

    def pick(key: str, dtype: str = "string") -> Column:
        return F.col(lower[key]).cast(dtype) if key in lower else F.lit(None).cast(dtype)

    return raw.select(
        F.monotonically_increasing_id().alias("rule_id"),
        pick("layer").alias("layer"),
        pick("schema").alias("schema_name"),
        pick("table").alias("table_name"),
        pick("name").alias("rule_name"),
        pick("constraint").alias("rule_sql"),
        pick("criticality").alias("criticality"),
        F.coalesce(pick("enabled", "boolean"), F.lit(True)).alias("enabled"),
    )


def _checked(df: DataFrame, rule: QualityRule) -> Column:
    try:
        c = F.expr(rule.sql)
        df.select(c.alias("x")).schema
    except (AnalysisException, ParseException) as err:
        raise ValueError(f"quality rule {rule.name!r} does not analyse: {err}") from err
    return F.coalesce(c, F.lit(False))


def _unique_columns(df: DataFrame, rule: QualityRule) -> list[str] | None:
    """The columns a rule wants to be unique together, if that is all it says."""
    said = UNIQUE_RULE.fullmatch(rule.sql)
    columns = re.split(r"\s*,\s*", said[1]) if said else []
    known = {c.lower() for c in df.columns}
    return columns if columns and all(c.lower() in known for c in columns) else None


def _mark_repeats(df: DataFrame, columns: Sequence[str], mark: str) -> DataFrame:
    """Add ``mark``, true where the values of ``columns`` occur in several rows and else NULL.

    Rows are counted before they are shuffled, and only the repeated keys are joined back, so
    a key with very many rows is not gathered in one task.  NULLs count as equal.
    """
    names = [f"{mark}_{i}" for i in range(len(columns))]
    keys = df.groupBy(*columns).agg(F.count("*").alias(mark)).filter(F.col(mark) > 1).toDF(*names, mark)
    keys = keys.withColumn(mark, F.lit(True))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(columns, names)])
    return df.join(keys, same, "left").drop(*names)


def flag_rules(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add one boolean pass flag per rule (``__dq_pass_<i>``, by ``rule_id``), in one projection.

    A rule that only asks for unique columns is answered from counts per key instead.

    The result can be written and then given to ``check_and_split`` and
    ``quality_metrics``, which don't evaluate the rules again.
    """
    if f"{_FLAG}0" in df.columns:
        return df
    flags, marked = [], df
    for i, rule in enumerate(sorted(rules, key=lambda r: r.rule_id)):
        unique = _unique_columns(df, rule)
        if unique:
            marked = _mark_repeats(marked, unique, f"{_REPEATED}{i}")
        flags.append((F.col(f"{_REPEATED}{i}").isNull() if unique else _checked(df, rule)).alias(f"{_FLAG}{i}"))
    return marked.select(*[F.col(quote(c)) for c in df.columns], *flags)


def _names(rules: Sequence[QualityRule], severity: str) -> Column:
    chosen = [(i, r) for i, r in enumerate(rules) if r.severity == severity]
    if not chosen:
        return F.array().cast("array<string>")
    return F.array_compact(
        F.array(*[F.when(~F.col(f"{_FLAG}{i}"), F.lit(r.name)) for i, r in chosen])
    )


def check_and_split(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Every row with ``_errors`` and ``_warnings``: names of failed rules by ``rule_id``."""
    rules = sorted(rules, key=lambda r: r.rule_id)
    flagged = flag_rules(df, rules)
    return flagged.select(
        *[F.col(quote(c)) for c in df.columns if not c.startswith(_FLAG)],
        _names(rules, ERROR).alias(ERRORS), _names(rules, WARN).alias(WARNINGS),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows that fail no error rule (warnings stay), without the check columns."""
    return checked.where(F.size(ERRORS) == 0).drop(ERRORS, WARNINGS)


def failing_rows(checked: DataFrame) -> DataFrame:
    return checked.where((F.size(ERRORS) > 0) | (F.size(WARNINGS) > 0))


def quality_metrics(
    df: DataFrame,
    rules: Sequence[QualityRule],
    schema: str,
    table: str,
    now: dt.datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """One row per rule with passing, failing and total counts, in a single aggregate.

    ``evaluation`` is the run time as ``yyyyMMdd_HHmm``.
    """
    rules = sorted(rules, key=lambda r: r.rule_id)
    if not rules:
        return df.sparkSession.createDataFrame([], METRICS_SCHEMA)
    flagged = flag_rules(df, rules)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(~F.col(f"{_FLAG}{i}")).alias(f"f{i}") for i in range(len(rules))],
    )
    per_rule = counts.select(
        "total",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(r.name).alias("name"), F.col(f"f{i}").alias("failing"))
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r"),
    )
    ts = time_literal(now)
    usr = user_literal(user)
    return per_rule.select(
        F.lit(table).alias("table"),
        F.lit(schema).alias("schema"),
        F.col("r.name").alias("name"),
        (F.col("total") - F.col("r.failing")).alias("passing_records"),
        F.col("r.failing").alias("failing_records"),
        F.col("total").alias("total_number_of_records"),
        ts.alias("timestamp"),
        F.date_format(ts, "yyyyMMdd_HHmm").alias("evaluation"),
        ts.alias("created_at"),
        usr.alias("created_by"),
        ts.alias("updated_at"),
        usr.alias("updated_by"),
    )


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("passing_records", T.LongType()),
        T.StructField("failing_records", T.LongType()),
        T.StructField("total_number_of_records", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("evaluation", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("updated_by", T.StringType()),
    ]
)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("json_data", T.StringType()),
        T.StructField("errors", T.StringType()),
        T.StructField("warnings", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("updated_by", T.StringType()),
    ]
)


def append_if_present(df: DataFrame, table: str | None) -> bool:
    """Append rows to an existing table by column name; a missing table is skipped with
    a warning (quality results must never stop a load), and columns it lacks are added."""
    if table is None:
        return False
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        log.warning("table %s does not exist; skipping %s rows", table, "quality")
        return False
    write_append(df, table, schema_evolution=True)
    return True


def quarantine_rows(
    checked: DataFrame,
    schema: str,
    table: str,
    now: dt.datetime | None = None,
    user: str | None = None,
) -> DataFrame:
    """Failing rows as JSON (NULL fields kept) with their failed error and warning rules."""
    data_cols = [c for c in checked.columns if c not in (ERRORS, WARNINGS)]
    ts = time_literal(now)
    usr = user_literal(user)

    def joined(c: Column) -> Column:
        return F.when(F.size(c) > 0, F.array_join(c, ","))

    return failing_rows(checked).select(
        F.lit(schema).alias("schema"),
        F.lit(table).alias("table"),
        F.to_json(
            F.struct(*[F.col(c) for c in data_cols]),
            {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT},
        ).alias("json_data"),
        joined(F.col(ERRORS)).alias("errors"),
        joined(F.col(WARNINGS)).alias("warnings"),
        ts.alias("created_at"),
        usr.alias("created_by"),
        ts.alias("updated_at"),
        usr.alias("updated_by"),
    )


@dataclass(frozen=True)
class Constraint:
    """A declared constraint: a SQL expression that a row must not make false."""

    name: str
    kind: str  # "not_null", "check" or "unique"
    columns: tuple[str, ...] = ()
    sql: str | None = None


def constraint_violations(df: DataFrame, constraints: Iterable[Constraint]) -> DataFrame:
    """Number of violating rows per constraint, zero included, as ``constraint_name,
    violating_rows``.

    NOT NULL counts rows with any listed column NULL; a CHECK counts rows where it is
    false (NULL passes, as in SQL); UNIQUE counts rows whose non-NULL key occurs more
    than once.  Row-level constraints share one aggregate; each unique key adds one
    grouped aggregate.
    """
    constraints = list(constraints)
    spark = df.sparkSession
    row_level = [c for c in constraints if c.kind in ("not_null", "check")]
    parts: list[DataFrame] = []
    if row_level:
        aggs = []
        for c in row_level:
            if c.kind == "not_null":
                bad = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in c.columns])
            else:
                bad = ~F.coalesce(F.expr(c.sql), F.lit(True))
            aggs.append(F.count_if(bad).alias(c.name))
        counted = df.agg(*aggs)
        parts.append(
            counted.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c.name).alias("constraint_name"), F.col(c.name).alias("violating_rows"))
                            for c in row_level
                        ]
                    )
                ).alias("c")
            ).select("c.*")
        )
    for c in constraints:
        if c.kind != "unique":
            continue
        keyed = df.where(reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in c.columns]))
        dup = keyed.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts.append(
            dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows")).select(
                F.lit(c.name).alias("constraint_name"), "violating_rows"
            )
        )
    if not parts:
        return spark.createDataFrame([], "constraint_name string, violating_rows bigint")
    return reduce(DataFrame.unionByName, parts)


def assert_constraints(violations: DataFrame) -> None:
    """Refuse a write: raise when any constraint has violating rows."""
    bad = violations.where("violating_rows <> 0").collect()
    if bad:
        detail = ", ".join(f"{r['constraint_name']}={r['violating_rows']}" for r in bad)
        raise ValueError(f"constraint violations: {detail}")


def generate_constraints(
    rules: DataFrame, rule_col: str = "Rule", column_col: str = "Column", constraint_col: str = "Constraint"
) -> DataFrame:
    """Fill empty constraints of a rule-template table.

    ``NOT_NULL`` / ``IS_NOT_NULL`` expand a comma-separated column list into ANDed
    ``IS NOT NULL`` checks; ``VALID_TIMESTAMP_FORMAT`` into checks that each column parses
    as ``yyyy-MM-dd HH:mm:ss.SSS``.  Other rules give an empty string; a non-blank
    constraint stays.  Rule names ignore case.
    """
    cols = F.transform(F.split(F.col(column_col), ","), lambda x: F.trim(x))
    rule = F.upper(F.trim(F.col(rule_col)))
    not_null = F.array_join(F.transform(cols, lambda c: F.concat(c, F.lit(" IS NOT NULL"))), " AND ")
    ts_ok = F.array_join(
        F.transform(
            cols,
            lambda c: F.concat(F.lit("try_to_timestamp("), c, F.lit(", 'yyyy-MM-dd HH:mm:ss.SSS') IS NOT NULL")),
        ),
        " AND ",
    )
    generated = (
        F.when(rule.isin("NOT_NULL", "IS_NOT_NULL"), not_null)
        .when(rule == "VALID_TIMESTAMP_FORMAT", ts_ok)
        .otherwise(F.lit(""))
    )
    existing = F.col(constraint_col)
    return rules.withColumn(
        constraint_col,
        F.when(existing.isNotNull() & (F.trim(existing) != ""), existing).otherwise(generated),
    )


def check_templates(
    df: DataFrame, templates: DataFrame, name_col: str = "Name", rule_col: str = "Rule", column_col: str = "Column",
    constraint_col: str = "Constraint",
) -> DataFrame:
    """Expand rule templates into checks and count the rows that pass and fail each.

    Templates that expand to nothing give no row.  A row passes when the check is true, and
    fails when it is false or NULL; a value that can't be read as a check needs it counts as
    NULL.  All checks share one pass over the rows.
    """
    spark = df.sparkSession
    expanded = generate_constraints(templates, rule_col, column_col, constraint_col).where(F.trim(F.col(constraint_col)) != "")
    checks = [(r[name_col], r[constraint_col]) for r in expanded.collect()]
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")  # how conversions fail is settled when the plan is built
    try:
        passing = [F.count_if(F.coalesce(F.expr(sql).cast("boolean"), F.lit(False))) for _, sql in checks]
        counted = df.agg(F.count("*").alias("total"), F.array(*passing).cast("array<bigint>").alias("passing"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    names = F.array(*(F.lit(name) for name, _ in checks)).cast("array<string>")
    return counted.select("total", F.inline(F.arrays_zip(names.alias("name"), F.col("passing").alias("passing_records")))).select(
        "name", "passing_records", (F.col("total") - F.col("passing_records")).alias("failing_records"),
        F.col("total").alias("total_number_of_records"),
    )


@dataclass(frozen=True)
class Alert:
    number: int
    name: str
    table: str
    predicate: str


def alert_summary(df: DataFrame, alerts: Sequence[Alert], sample_size: int = 5) -> DataFrame:
    """Per alert: ``Alert <n>: <name>_<table>``, the number of matching rows and up to
    ``sample_size`` matching rows as JSON.

    The count is one aggregate over all alerts; each sample is a bounded ``limit`` of
    its own filter, so no task ever gathers more than ``sample_size`` rows per alert.
    """
    spark = df.sparkSession
    if not alerts:
        return spark.createDataFrame([], "alert_no int, title string, match_count bigint, sample array<string>")
    counts = df.agg(*[F.count_if(F.coalesce(F.expr(a.predicate), F.lit(False))).alias(f"a{a.number}") for a in alerts])
    row_json = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT},
    )
    samples = [
        df.where(F.expr(a.predicate))
        .limit(sample_size)
        .agg(F.collect_list(row_json).alias("sample"))
        .select(F.lit(a.number).alias("alert_no"), "sample")
        for a in alerts
    ]
    sample_df = reduce(DataFrame.unionByName, samples)
    count_rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a.number).alias("alert_no"),
                        F.lit(f"Alert {a.number}: {a.name}_{a.table}").alias("title"),
                        F.col(f"a{a.number}").alias("match_count"),
                    )
                    for a in alerts
                ]
            )
        ).alias("a")
    ).select("a.*")
    return count_rows.join(sample_df, "alert_no").select(
        F.col("alert_no").cast("int"), "title", "match_count", "sample"
    )
