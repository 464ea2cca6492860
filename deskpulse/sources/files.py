"""File system helpers for any storage that Spark supports: local disk, HDFS and object stores."""

from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this marker last, so its presence means the output is complete. Clusters can disable it,
# so the writer option enables it explicitly.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Raw data is mostly high-cardinality IDs and timestamps, for which Parquet would build and then discard dictionaries.
# Small row groups let several tasks read one file in parallel.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the folders directly under ``parent`` that contain a ``marker`` file."""
    return [path.split("/")[-2] for path in glob_paths(spark, f"{parent}/*/{marker}")]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    file_system.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
