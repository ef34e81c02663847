"""File sinks: a lossless CSV export and a compressed archive of a listing table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written for SQL NULL; an empty string is written as "" so the two stay distinct. A text that begins with a
# backslash gets another one in front, so no text looks like NULL.
CSV_NULL = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header in every file; text, padding, '' and NULL survive.

    Fields are quoted with '"' and quotes doubled, never trimmed. NULL is written as ``\\N``, and a leading
    backslash of a text is doubled.
    """
    (_texts(df, lambda text: F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)).write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("emptyValue", '""').option("quoteAll", "true").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an :func:`export_csv` folder back with its schema."""
    back = (spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
            .option("emptyValue", "").option("multiLine", "true").option("mode", "FAILFAST").schema(schema).csv(path))
    return _texts(back, lambda text: F.when(text.startswith("\\"), text.substr(F.lit(2), F.length(text))).otherwise(text))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes))


def archive(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Write a compressed Parquet snapshot to a new path; an existing path is never overwritten."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
