"""Tables that are corrected without being rewritten: later versions of rows lie beside the first.

``<path>/version=0`` holds the table as first stored, each further version only the rows that a
correction changed. Nothing is ever deleted, so readers are never without a table and a stopped
correction can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.sources.sink import write_table


def store_version(df: DataFrame, path: str, version: int = 0) -> DataFrame:
    """Write ``df`` as one version of the table at ``path`` and return what was written."""
    return write_table(df, f"{path}/version={version}")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The versions of the table at ``path``, by the names of their folders."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))


def next_version(spark: SparkSession, *paths: str) -> int:
    """A number above all versions of the given tables, those without rows included."""
    return 1 + max(_versions(spark, path)[-1] for path in paths)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table as it now stands: of rows equal in ``keys``, those of the newest version.

    Only the corrected rows, few beside the table, are grouped; the first version is not shuffled
    while they are small enough to be sent to every task. Later versions are read by themselves, since
    Spark takes a filtered table to be as large as the whole.
    """
    first = spark.read.parquet(f"{path}/version=0")
    corrected = [f"{path}/version={v}" for v in _versions(spark, path) if v > 0]
    if not corrected:
        return first
    columns, rest = first.columns, [c for c in first.columns if c not in keys]
    later = spark.read.schema(first.schema).option("basePath", path).parquet(*corrected)
    later = later.groupBy(*keys).agg(F.max_by(F.struct(*rest), "version").alias("_r")).select(*keys, "_r.*")
    return first.join(later.select(*keys), list(keys), "left_anti").select(*columns).unionByName(later.select(*columns))
