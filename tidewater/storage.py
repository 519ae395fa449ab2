"""Where jobs keep their outputs, checkpoints and staged files.

Every folder a job creates lives under the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster names storage that every executor and the Spark driver can reach. A
machine-local folder is only used when the master itself is local, where the
local disk *is* shared by all tasks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs may write to: the session's checkpoint
    directory. Read through the session's settings first, so it also works
    where no SparkContext is reachable (Spark Connect)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir to storage that all executors can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when it is remote."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path or path.startswith(("hdfs:", "s3a:", "gs:", "abfs:")):
        return None
    return path


def _listing(spark: SparkSession, path: str) -> list[str]:
    """The data files Spark lists under ``path``. The text source has a fixed
    schema, so listing reads no file."""
    return list(spark.read.format("text").load(path).inputFiles())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether any data file exists at ``path``."""
    try:
        return bool(_listing(spark, path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one data file rather than a folder of them."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = _listing(spark, path)
    return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of a ``column=value`` folder level directly under ``path``,
    from the files Spark lists for the dataset."""
    if not exists(spark, path):
        return []
    prefix = f"/{column}="
    values = set()
    for f in _listing(spark, path):
        if prefix in f:
            values.add(f.split(prefix, 1)[1].split("/", 1)[0])
    return sorted(values)

