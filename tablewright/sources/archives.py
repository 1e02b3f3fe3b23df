"""ZIP archives of CSV files, unpacked into one table.

Each archive is one ``binaryFile`` row; a ``mapInPandas`` task opens it with the standard
``zipfile`` module and emits the raw CSV records of every member together with the
archive and member names.  Records are then parsed JVM-side with ``from_csv`` and the
declared schema, so values read exactly as ``spark.read.csv`` would read them.  An
archive cannot be split, so one task handles one archive; archives are spread over
tasks by Spark as files.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


RECORD_SCHEMA = "archive string, member string, record_no long, record string"
_BATCH = 10_000
_QUOTES = re.compile(r"\\.", re.DOTALL)  # a backslash and what it escapes


def split_records(lines: Iterable[str]) -> Iterator[str]:
    """Join the lines of CSV text to records, keeping quoted line breaks inside their record.

    A quote after a backslash belongs to the value, as Spark's CSV writer leaves it.  Lines end in a line feed, which may follow a carriage return; nothing else ends one.
    """
    pending: list[str] = []
    quotes = 0
    for line in lines:
        pending.append(line)
        quotes += _QUOTES.sub("", line).count('"')
        if quotes % 2 == 0:
            yield "".join(pending).removesuffix("\n").removesuffix("\r")
            pending, quotes = [], 0
    if pending:
        yield "".join(pending)


def unzip_records(header: bool, member_suffix: str, batch_rows: int = _BATCH):
    """The per-partition function of :func:`zip_csv_ingest`; members are read line by line."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: dict[str, list] = {"archive": [], "member": [], "record_no": [], "record": []}
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = os.path.basename(path)
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not info.filename.lower().endswith(member_suffix):
                            continue
                        lines = io.TextIOWrapper(zf.open(info), encoding="utf-8", newline="\n")
                        for i, rec in enumerate(split_records(lines)):
                            if header and i == 0:
                                continue
                            out["archive"].append(archive)
                            out["member"].append(info.filename)
                            out["record_no"].append(i)
                            out["record"].append(rec)
                            if len(out["record"]) >= batch_rows:
                                yield pd.DataFrame(out)
                                out = {k: [] for k in out}
        if out["record"]:
            yield pd.DataFrame(out)

    return run


def zip_csv_ingest(
    spark: SparkSession,
    directory: str,
    schema: T.StructType | str,
    csv_options: Mapping[str, str] | None = None,
    header: bool = True,
) -> DataFrame:
    """One row per CSV record of every member of every ZIP archive in ``directory``:
    ``archive``, ``member``, then the declared columns."""
    options = {k: v for k, v in (csv_options or {}).items() if k != "header"}
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(directory)
        .select("path", "content")
    )
    records = archives.mapInPandas(unzip_records(header, ".csv"), RECORD_SCHEMA)
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    parsed = records.select("archive", "member", F.from_csv("record", ddl, options).alias("r"))
    return parsed.select("archive", "member", "r.*")

