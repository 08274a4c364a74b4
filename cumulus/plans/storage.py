"""Where jobs write: a shared folder taken from the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage that every
executor and the driver can reach, so written tables and checkpoints survive
the loss of any executor. Jobs never fall back to a machine-local folder:
without a checkpoint directory they stop with an error.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint directory, the same in every session, or an error if there is none.

    ``getCheckpointDir`` names a new folder for each session within the configured one.
    """
    sc = spark.sparkContext
    own = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (own and own.rstrip("/").rpartition("/")[0])
    if not root:
        raise RuntimeError(
            "cumulus jobs write to shared storage: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) before running them"
        )
    if not own:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over ``inputs``: reruns land on the same path."""
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cumulus/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: later runs leave its tables alone."""
    return f"{checkpoint_root(spark)}/cumulus/{job}/{uuid.uuid4().hex}"


def delivery_dir(spark: SparkSession, job: str, *tables: str) -> str:
    """A folder for ``job`` over the files now at ``tables``: a rerun finds it again, and a
    replaced delivery gets a new one. Size, number and time of the files tell them apart."""
    state = []
    for table in tables:
        fs, p = _fs_path(spark, table)
        held = fs.getContentSummary(p)
        state.append(f"{table}:{held.getLength()}:{held.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}")
    return job_dir(spark, job, *state)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in the folder ``path``."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)]


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name whole or not at all. Fails if it exists."""
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{target.getParent()}/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by another job meanwhile")


#: Folders that this process has written and may delete again, by the table they belong to.
_own: dict[str, set[str]] = {}


def remove_own(spark: SparkSession, made: set[str], needed: set[str], table: str) -> None:
    """Note the folders just ``made`` for ``table``, and delete those made earlier in this
    process that are no longer ``needed``."""
    held = _own.setdefault(table, set())
    held |= made
    for path in held - needed:
        fs, p = _fs_path(spark, path)
        fs.delete(p, True)
    held &= needed


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; an empty one when nothing has been written there."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write an empty ``_SUCCESS`` marker (for folders not written by a Spark commit)."""
    fs, p = _fs_path(spark, f"{path}/_SUCCESS")
    fs.create(p, True).close()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet. A failed write leaves no table, old or new."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)

