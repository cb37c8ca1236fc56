"""File system helpers for operations that Spark's readers and writers don't cover."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The Parquet writer buffers a whole row group outside Spark's managed memory and cannot spill it.
_ROW_GROUP_BYTES = 32 * 2**20


class HadoopPath:
    """A path on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self._locate(self.path)
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists. The path may be a glob pattern."""
        return bool(self.glob(""))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a pattern relative to this directory."""
        file_system, path = self._locate(f"{self.path}/{pattern}")
        return [
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        ]

    def touch(self, name: str) -> None:
        """Create an empty file in this directory. Fails if it already exists."""
        file_system, path = self._locate(f"{self.path}/{name}")
        file_system.create(path, False).close()

    def n_bytes(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        file_system, path = self._locate(self.path)
        return file_system.getContentSummary(path).getLength()

    def create_until_exit(self) -> Callable[[], None]:
        """Create a new directory that is deleted when the application exits.

        Returns a cleanup callback that deletes it immediately.
        """
        file_system, path = self._locate(self.path)
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

        def cleanup() -> None:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

        return cleanup

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, or return an empty DataFrame if the path is missing."""
    if not HadoopPath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def get_no_dictionary_options(df: DataFrame) -> dict[str, object]:
    """Return Parquet options that disable dictionary encoding for float, double and binary columns.

    These computed values rarely repeat, so dictionary encoding only doubles the write time.
    The options also set the row group size.
    """
    computed_columns = [
        name for name, dtype in df.dtypes if dtype in ("double", "float", "binary")
    ]
    options = {f"parquet.enable.dictionary#{name}": False for name in computed_columns}
    return options | {"parquet.block.size": _ROW_GROUP_BYTES}


def source_file_name() -> Column:
    """Return the name of the file that each row was read from."""
    # File metadata is percent-encoded, but '+' is literal and must not be decoded as a space.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def read_whole_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each small text file as one ``(file_name, body)`` row. A missing path yields no rows."""
    if not HadoopPath(spark, path).exists():
        return create_empty_df(spark, "file_name STRING, body STRING")
    files = spark.read.text(path, wholetext=True)
    return files.select(
        source_file_name().alias("file_name"), F.col("value").alias("body")
    )
