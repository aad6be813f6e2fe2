"""Session settings and the shared work folder.

Jobs that store intermediate or final tables write them below the folder the
cluster names in ``spark.checkpoint.dir``, a location every executor can
reach.  Only a local session without that setting gets a fresh temporary
folder, which is then also made the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_made: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs "
            "that store tables"
        )
    base = tempfile.mkdtemp(prefix="sectorflow-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(parent: str, name: str) -> str:
    """A new, unused folder path below ``parent``, remembered as made by this run."""
    folder = f"{name}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return f"{parent.rstrip('/')}/{folder}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, inside the shared folder."""
    return new_folder(shared_dir(spark), name)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this run made by :func:`new_folder`; any other path is left alone."""
    folder = path.rstrip("/").rsplit("/", 1)[-1]
    if folder not in _made:
        return False
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)
    _made.discard(folder)
    return True


def table_dir(spark: SparkSession, name: str) -> str:
    """The folder that holds the copies of a stored table, inside the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"

