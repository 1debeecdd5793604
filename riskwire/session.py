"""Session helpers: table loading and the shared work location."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def read_stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Stream the files at ``path`` (a folder of any name, or one file of a folder).

    File streams watch folders; a single file is read as its folder filtered
    to that file name.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    base, name = posixpath.split(path.rstrip("/"))
    if "." in name and not is_folder(spark, path):
        return reader.option("pathGlobFilter", name).load(base)
    return reader.load(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and stream checkpoints.

    This is ``spark.checkpoint.dir`` as the session names it. When a session
    sets none, the SQL warehouse is used, unless that is a local folder of one
    machine of a cluster.
    """
    conf = spark.conf
    for key in ("spark.checkpoint.dir",):
        value = conf.get(key, None)
        if value:
            return value
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    warehouse = conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return warehouse


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), "riskwire", f"{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several files, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the shared folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = posixpath.join(shared_dir(spark), "riskwire", "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
