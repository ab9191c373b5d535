"""Writing tables: staged results and append-only publication targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from glidepath.session import path_exists


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading back the written files (instead of the lazy plan) cuts the lineage:
    later actions neither recompute the plan nor see a different answer if
    the inputs change, and a lost executor only loses files already committed.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created if absent).

    Each append commits through Spark's output committer, so a failed task
    leaves no partial files behind in the table.
    """
    df.write.mode("append").parquet(path)


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch={batch_id:012d}"


def newest_batch(spark: SparkSession, out: str) -> str | None:
    """Path of the highest-numbered batch folder under ``out`` (None if none)."""
    if not path_exists(spark, out):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("batch=")
    )
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out}/{n}/_SUCCESS"))]
    return f"{out}/{done[-1]}" if done else None
