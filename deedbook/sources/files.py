"""File system operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def ensure_replaceable(
    spark: SparkSession, path: str, partition: str | None = None
) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than Spark output.

    An overwrite deletes the whole directory, so this guards against data loss from a mistyped path.
    """
    spark_prefixes = (
        "part-",
        "_",
        ".spark-staging-",
        *([f"{partition}="] if partition else []),
    )
    unexpected_names = [
        name for name in list_names(spark, path) if not name.startswith(spark_prefixes)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not a table that can be replaced: it holds {unexpected_names[0]}"
        )


def data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each data file path in a directory to its size in bytes, skipping hidden and metadata files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        f"{folder}/{name}": size for name, size in sizes.items() if name[0] not in "._"
    }


def input_size_at_most(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` reads from files and the total size of its sources is at most ``max_bytes``.

    A checkpointed source contributes Spark's size estimate, which defaults to a huge value when unknown.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(sizes) <= max_bytes and bool(df.inputFiles())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/_{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class ManagedFolder:
    """A uniquely named directory under ``parent``. These are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.name = f"deedbook-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory path under ``parent`` and delete the directory on exit."""
    temp_dir = ManagedFolder(spark, parent)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
