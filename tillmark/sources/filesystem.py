"""Lightweight metadata operations on any Hadoop-compatible file system. These do not read or write table data."""

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves identically in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of newly written files in a directory from ``old_ext`` to ``new_ext``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if (name := status.getPath().getName()).endswith(old_ext):
            if not fs.rename(
                status.getPath(),
                hadoop_path.suffix(f"/{name.removesuffix(old_ext)}{new_ext}"),
            ):
                raise OSError(f"cannot rename {name} in {folder}")


def walk_files(
    spark: SparkSession, folder: str, containing: Sequence[str] = ()
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield (name, size in bytes, mtime in ms) for files whose names contain all given substrings."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    pending_dirs = [hadoop_path]
    while pending_dirs:
        statuses = fs.listStatusIterator(pending_dirs.pop())
        while statuses.hasNext():
            if (status := statuses.next()).isDirectory():
                pending_dirs.append(status.getPath())
                continue
            name = status.getPath().getName()
            if all(substring in name for substring in containing):
                yield name, status.getLen(), status.getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted on process exit at the latest. ``parent`` is left intact."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._system, self._location = _get_fs_and_path(
            spark, f"{parent}/{prefix}{uuid4().hex}"
        )
        if not self._system.mkdirs(self._location):
            raise OSError(f"cannot create a folder in {parent}")
        self._system.deleteOnExit(self._location)
        self.path = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata to detect added, removed or rewritten data files under ``paths`` without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return str(
        listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).collect()[0][0]
    )


def read_parquet_column_names(scan: DataFrame) -> list[str] | None:
    """Return the physical and partition column names of a Parquet scan, or None if it has no input files.

    Like Spark's schema inference, this inspects a single file, but it does not launch a Spark job.
    """
    spark = scan.sparkSession
    files = scan._jdf.inputFiles()
    if not len(files):
        return None
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(files[0])
    )
    input_file_class = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        file_columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
    finally:
        reader.close()
    partition_columns = [
        segment.partition("=")[0] for segment in files[0].split("/") if "=" in segment
    ]
    return file_columns + partition_columns
