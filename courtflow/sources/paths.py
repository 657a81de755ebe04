"""Path operations for any file system accessible through the session's Hadoop configuration."""

from pyspark.sql import SparkSession

# Spark's output committer creates this file once the entire write has succeeded.
SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that every task resolves it the same way."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's entry names from a single listing, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not entries:
        return []
    # Fetch all paths as one "{path,path}" string to avoid a Py4J round trip per entry.
    serialized_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(entries)
    return f",{serialized_paths[1:-1]}".split(
        "," + join(entries[0].getParent().toString(), "")
    )[1:]


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a folder, or of all paths matching a glob pattern."""
    file_system, hadoop_path = resolve(spark, folder)
    matched_paths = [hadoop_path] if file_system.exists(hadoop_path) else []
    matched_paths = matched_paths or [
        status.getPath() for status in file_system.globStatus(hadoop_path) or ()
    ]
    return sum(
        file_system.getContentSummary(path).getLength() for path in matched_paths
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder written by this run. The target must not already exist."""
    file_system, hadoop_path = resolve(spark, source)
    if not file_system.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders that this run named and created."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.delete(hadoop_path, True)
