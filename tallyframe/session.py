"""Session-level helpers: shared work folders and storage paths.

Jobs that write an output and read it back need a folder that every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local temporary folder there. Only a local-mode
session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Also makes sure ``DataFrame.checkpoint`` writes under it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage so jobs can checkpoint and write intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="tallyframe-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/tallyframe/{purpose}-{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``.

    Used for metadata only (existence, listings, qualification); data is
    always read and written through Spark.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def child_path(spark: SparkSession, parent, name: str):
    """A Hadoop ``Path`` for ``name`` inside the Hadoop ``Path`` ``parent``."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, name)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path on its Hadoop file system."""
    fs, hadoop_path = file_system(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()
