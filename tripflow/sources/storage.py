"""File system helpers for shared storage, including scratch and staging folders accessible to all executors."""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FEW_FILES_THRESHOLD = 16
_MIN_REPARTITION_BYTES = 4 << 20
_TWO_ROW_GROUPS_BYTES = 256 << 20

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def unique_subfolder(folder: str) -> str:
    """Return a unique path for one write. Appending to a shared folder would commit a killed job's leftover files."""
    return join_path(folder, uuid.uuid4().hex)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape `path` if it exists; otherwise treat it as a glob pattern."""
    return literal_pattern(path) if exists(spark, path) else path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without relative segments."""
    return _resolve_path(spark, path)[1].toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file, such as a job's progress marker."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def fingerprint(*settings: object) -> str:
    """Return a short hash of the settings for use in a folder name."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


def require_paths(**paths: str | None) -> None:
    missing = [name for name, path in paths.items() if not path]
    if missing:
        raise ValueError(f"Missing required path: {', '.join(missing)}")


def require_disjoint_paths(spark: SparkSession, target: str, *others: str) -> None:
    """Raise ValueError if `target` equals, contains or is nested in another path that the job reads or writes."""
    target_prefix = join_path(absolute(spark, target), "")
    for other in others:
        other_prefix = join_path(absolute(spark, other), "")
        if other_prefix.startswith(target_prefix) or target_prefix.startswith(
            other_prefix
        ):
            raise ValueError(f"The target {target} overlaps {other}")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the Spark application exits."""
    folder = join_path(
        shared_folder(spark), "tripflow", f"{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch folders this thread created in the block. DataFrames backed by them become invalid."""
    scoped_folders = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for fs, hadoop_path in (
            _resolve_path(spark, folder) for folder in scoped_folders
        ):
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def get_staging_folder(spark: SparkSession, job: str, target: str) -> str:
    """Return the default staging folder, which is stable across sessions and unique per job and target.

    It is under `spark.checkpoint.dir` if that is set, and otherwise in a hidden folder next to the target.
    """
    target = absolute(spark, target)
    folder = spark.conf.get("spark.checkpoint.dir", None)
    root = (
        join_path(folder, "tripflow", "staging")
        if folder
        else join_path(target.rstrip("/").rpartition("/")[0], "_staging")
    )
    return join_path(root, f"{job}-{fingerprint(target)}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, so the result is reused and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a few medium-sized files across all cores, before expensive per-row work.

    A gzipped file or a single Parquet row group is read by one task. Tiny and large inputs are returned unchanged.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) > min(parallelism // 2, _FEW_FILES_THRESHOLD):
        return df
    resolved_paths = (_resolve_path(spark, unquote(uri)) for uri in files)
    total_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
    return (
        df.repartition(parallelism)
        if _MIN_REPARTITION_BYTES <= total_bytes <= _TWO_ROW_GROUPS_BYTES
        else df
    )


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
