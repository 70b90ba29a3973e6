"""Session helpers: the shared working folder and run-scoped output folders."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.foldwise.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read
    from the session. Only a local-mode session without one gets a fresh
    scratch folder, so tests and single-machine runs work too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for this cluster")
    path = tempfile.mkdtemp(prefix="foldwise-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.foldwise.outputDir`` or a folder beside the checkpoints."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/foldwise-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing is ever written twice to it."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that persists across runs (fold tables, trial logs, stores)."""
    return "/".join([output_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and fs.getFileStatus(jpath).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
