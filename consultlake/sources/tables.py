"""Access to the landed tables of a collection folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Landing retries can repeat a row
exactly (same body or page id); :meth:`Tables.distinct` keeps one row per id without shuffling the
bodies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consultlake.session import new_work_dir


class Tables:
    """The landed tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._distinct: dict[tuple[str, str], DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def distinct(self, name: str, key: str) -> DataFrame:
        """``name`` with one row per ``key``; rows sharing a key are known to be copies."""
        cache_key = (name, key)
        if cache_key not in self._distinct:
            self._distinct[cache_key] = drop_copies(self.read(name), key)
        return self._distinct[cache_key]


def drop_copies(raw: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` of a file scan whose equal-key rows are exact copies; null is one key.

    Only keys and file positions are shuffled to find the surplus copies. Their positions are written to the
    shared folder, so Spark knows their size when it plans the anti-join that drops them: a short list is
    broadcast and the (large) bodies stay where they were read.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    order = Window.partitionBy(key).orderBy("_file", "_row")
    path = new_work_dir(raw.sparkSession, "surplus")
    surplus = (raw.select(key, *place).withColumn("_copy", F.row_number().over(order))
               .where(F.col("_copy") > 1).select("_file", "_row"))
    surplus.write.parquet(path)
    surplus = raw.sparkSession.read.schema(surplus.schema).parquet(path)
    return raw.select("*", *place).join(surplus, ["_file", "_row"], "left_anti").select(*raw.columns)
