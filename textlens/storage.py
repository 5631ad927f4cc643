"""Where jobs keep what they write, and guards for data that reaches the driver."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, reports, models and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own, which is also made the
    session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        path = tempfile.mkdtemp(prefix="textlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
        _LOCAL_FALLBACK[key] = path
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(storage_root(spark), "rdd"))


def _qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, the same from every working directory for an absolute one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def dataset_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """Folder for the output of ``job`` over the given input paths.

    The folder name carries a digest of the inputs, so the same job over other
    tables never reuses these files.
    """
    digest = hashlib.md5("|".join(_qualified(spark, s) for s in sources).encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/textlens/{job}/{digest}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small table, raising when it holds more than ``limit`` rows.

    Used for dictionaries and model state whose size does not grow with the
    corpus (stop lists, vocabularies, coefficients).
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is too large to collect")
    return rows


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Rows are computed once and go straight to compressed columns, which take a
    fraction of the space of cached or checkpointed rows.
    """
    path = f"{storage_root(df.sparkSession)}/textlens/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
