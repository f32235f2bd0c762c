"""Session settings and the shared work folder used for staging and lineage cuts.

Jobs that write intermediate tables or cut lineage put their files below the
folder named by ``spark.checkpoint.dir``. On a cluster that folder is shared
storage (HDFS, S3, ...), so any executor can read what another one wrote, and a
lost executor never takes intermediate results with it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "reviewlake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution turned on.

    Adaptive query execution re-plans joins from measured stage sizes: a join
    side that turns out small is broadcast, skewed partitions (the hot business
    of the review table) are split, and tiny shuffle partitions are merged.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: intermediate files must never go to a
    machine-local folder of one executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate data")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set (tests)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{checkpoint_root(spark)}/reviewlake/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a fresh catalog database whose tables live in the shared work folder."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label).lower()
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = new_work_dir(spark, name + ".db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path``; none if it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, src_path = _hadoop_path(spark, src)
    return bool(fs.rename(src_path, _hadoop_path(spark, dst)[1]))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting the lineage.

    Used between rounds of iterative jobs so that a lost executor recomputes at
    most one round, and so that nondeterministic steps are computed once.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
