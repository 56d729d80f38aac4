"""Session-level helpers: the shared work folder and partition counts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for lineage cuts and resumable state.

    It is the session's ``spark.checkpoint.dir``. On a cluster that setting
    must name a folder every executor can reach (HDFS, S3, ...), so a missing
    setting is an error there. Only a local session without the setting gets
    a fresh folder of its own, which is also registered as its checkpoint
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="linkweave-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/linkweave/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def grows(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the input, so that it is shuffled and never broadcast.

    Spark judges by the compressed size of files. The driver needs many times as
    much to build and send a table, and jobs in many rounds do so again and again.
    """
    return df.hint("merge")


def _located(spark: SparkSession, path: str) -> tuple:
    """A path and its file system as Spark resolves them: without a scheme, the default one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, located = _located(spark, path)
    return fs.exists(located)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file (run parameters, markers)."""
    fs, located = _located(spark, path)
    out = fs.create(located, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read a short text file written by :func:`write_small_text`; none if it is missing."""
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def delete_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself during the same run."""
    fs, located = _located(spark, path)
    if fs.exists(located):
        fs.delete(located, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is missing)."""
    fs, located = _located(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(located)) if fs.exists(located) else []


class OwnedFolder:
    """A work folder created by this process, deleted on :meth:`release`."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_work_dir(spark, label)
        self.n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` into the folder and read it back, which cuts its lineage."""
        self.n_tables += 1
        path = f"{self.path}/{self.n_tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        delete_own_dir(self.spark, self.path)
