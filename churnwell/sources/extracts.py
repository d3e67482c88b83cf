"""Monthly extract CSV files: landing them as text, and reading them the way the
extract step does.

Both read the files with a fixed all-text schema (no type inference) through
Spark's CSV reader, so large folders are split across tasks.  A line whose
field count differs from the header is a malformed record: landing quarantines
it instead of landing it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwell import schemas as S

log = logging.getLogger(__name__)

# Texts the extract step's CSV reader treats as missing values (its defaults),
# besides the empty field.
NA_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_CORRUPT = "_corrupt_line"


def _read_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The files' lines, each column under its trimmed header name, whatever the columns' order."""
    header = [c.strip() for c in spark.read.option("header", True).option("escape", '"').csv(folder).columns]
    if sorted(header) != sorted(columns):
        raise ValueError(f"the extract files have columns {header}, not {columns}")
    columns = header
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(_CORRUPT, T.StringType())])
    return (spark.read.schema(schema)
            .option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", "")
            .csv(folder)
            .withColumn("source_file", F.col("_metadata.file_name"))
            .withColumn("_pos", F.monotonically_increasing_id()))


def _with_line(df: DataFrame) -> DataFrame:
    """1-based data line number within each file.

    Ids grow with the read order inside a file (splits of one file are read in
    offset order), so the rank of the id per file is the line number; each
    window holds one file, bounded by the extract shard size.
    """
    w = Window.partitionBy("source_file").orderBy("_pos")
    return df.withColumn("line", F.row_number().over(w).cast("int"))


def read_extract_files(spark: SparkSession, folder: str,
                       columns: list[str] = S.RAW_BUSINESS) -> DataFrame:
    """One row per data line: the text columns, source_file and line.

    Empty fields and the missing-value tokens become null; every other field
    is kept exactly, spaces and case included.  Logs the shape.
    """
    raw = _read_csv(spark, folder, [c.strip() for c in columns])
    cols = [c.strip() for c in columns]
    out = _with_line(raw).select(
        *[F.when(F.col(c).isin(NA_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c) for c in cols],
        "source_file", "line")
    return out


@dataclass
class Landed:
    rows: DataFrame
    quarantine: DataFrame


def land_extract_files(spark: SparkSession, folder: str, landing_path: str,
                       load_time: dt.datetime, max_row_id: int) -> Landed:
    """Append the extract files' lines to the landing table at ``landing_path``.

    Fields land as text exactly (quotes removed, an empty field becomes null);
    load_dttm = ``load_time``; source_file = the file's base name; row_id =
    distinct ids above ``max_row_id``.  Lines with a wrong field count go to
    ``<landing_path>_quarantine``.  Landing the same files again appends again.
    """
    raw = _read_csv(spark, folder, S.RAW_BUSINESS).cache()
    good = raw.filter(F.col(_CORRUPT).isNull())
    bad = raw.filter(F.col(_CORRUPT).isNotNull()).select(
        "source_file", F.col(_CORRUPT).alias("line_text"))
    landed = good.select(
        *S.RAW_BUSINESS, F.lit(load_time).cast("timestamp").alias("load_dttm"), "source_file",
        (F.lit(max_row_id + 1) + F.col("_pos")).cast("long").alias("row_id"))
    landed.write.mode("append").parquet(landing_path)
    bad.write.mode("append").parquet(f"{landing_path}_quarantine")
    raw.unpersist()
    return Landed(spark.read.parquet(landing_path), spark.read.parquet(f"{landing_path}_quarantine"))


def report_shape(df: DataFrame) -> tuple[int, int]:
    rows, cols = df.count(), len(df.columns)
    log.info("extract shape: %d rows, %d columns", rows, cols)
    return rows, cols
