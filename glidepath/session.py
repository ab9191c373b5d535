"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter for correctness (UTC wall clock, ANSI arithmetic) and
# for scale (adaptive execution re-plans joins and coalesces partitions from
# runtime statistics, splits skewed shuffle partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "glidepath", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def java_charsets(spark: SparkSession) -> Iterator[None]:
    """Within this block, allow legacy Java charsets (EUC-KR) and make decode() replace bad bytes.

    Name repair decodes Latin-1 mojibake as EUC-KR. Spark 4 only accepts that
    charset with the legacy flag; with the replacing error action a malformed
    byte sequence becomes U+FFFD, which the repair then reports as a failure
    instead of failing the whole job. An expression keeps the settings it was
    built with, so a DataFrame made here may run later.
    """
    names = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder does not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running glidepath jobs")
        root = tempfile.mkdtemp(prefix="glidepath-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence test through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, for a later run to see that a step has ended."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(jpath)


__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "checkpoint_root",
    "java_charsets",
    "mark_done",
    "path_exists",
    "run_folder",
]
