"""Read and write named outputs in a folder as CSV, JSON Lines, text or Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from furrow.session import ZSTD_OPTIONS, new_work_folder
from furrow.sources.csv_files import CSV_DIALECT, CSV_READ_OPTIONS
from furrow.sources.folders import list_entries

# Name prefixes of the files and folders that Spark's file writers create.
_WRITER_FILES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "_started",
    "_committed",
    ".spark-staging",
)


@dataclass(frozen=True)
class OutputFolder:
    """A folder with one subfolder of part files per output.

    Each write overwrites the named output, even with an empty result, so reruns leave no stale
    data. Nothing else in the folder is modified. A write raises `FileExistsError` if the target
    subfolder contains anything other than Spark output files.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def given_or_new(cls, spark: SparkSession, folder: str | None) -> OutputFolder:
        """Use the given folder, defaulting to a new path under the cluster's shared folder."""
        return cls(spark, folder or new_work_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with ISO dates and with a header, even if there are no rows."""
        self._replacing(name, df).csv(self.path(name), **CSV_DIALECT)

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write one JSON object per line, preserving null fields and column order."""
        self._replacing(name, df).json(self.path(name), ignoreNullFields=False)

    def write_parquet(self, name: str, df: DataFrame) -> None:
        """Write a Parquet table."""
        self._replacing(name, df).parquet(self.path(name), **ZSTD_OPTIONS)

    def write_text(self, name: str, text: str) -> None:
        """Write a short string to a single text file."""
        df = self.spark.range(1, numPartitions=1).select(lit(text))
        self._replacing(name, df).text(self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output written by `write_csv`."""
        return self.spark.read.csv(
            self.path(name),
            schema,
            multiLine=True,
            lineSep="\n",
            mode="FAILFAST",
            **CSV_READ_OPTIONS,
        )

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output written by `write_json`."""
        return self.spark.read.json(self.path(name), schema, mode="FAILFAST")

    def read_parquet(self, name: str) -> DataFrame:
        """Read an output written by `write_parquet`."""
        return self.spark.read.parquet(self.path(name))

    def read_lines(self, name: str) -> DataFrame:
        """Read the lines of a text or JSON output into the `value` column."""
        return self.spark.read.text(self.path(name))

    def _replacing(self, name: str, df: DataFrame) -> DataFrameWriter:
        for entry in list_entries(self.spark, self.path(name)):
            if not entry.startswith(_WRITER_FILES):
                raise FileExistsError(
                    f"{self.path(name)} holds the foreign file {entry}"
                )
        return df.write.mode("overwrite")
