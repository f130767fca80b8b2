"""CSV reports partitioned by season."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybook.sources import csv_files
from tallybook.sources.fixed_files import replace_files
from tallybook.sources.folders import list_names
from tallybook.sources.tables import conform_to_schema, literal_table

_SEASON_PREFIX = "season_year="


@dataclass(frozen=True)
class SeasonStore:
    """Reports under ``<path>/season_year=<year>/``, readable by any CSV reader without duplicates.

    ``split_by`` lists additional partition columns within each season.
    """

    spark: SparkSession
    path: str
    schema: StructType
    split_by: Sequence[str] = ()

    def replace_all(self, reports: DataFrame) -> None:
        """Overwrite the store with ``reports``, truncating stale files to their header."""
        self._write(reports, keep_others=False)

    def replace_seasons(self, reports: DataFrame) -> None:
        """Overwrite only the partitions present in ``reports``."""
        self._write(reports, keep_others=True)

    def season_folders(self) -> dict[int, str]:
        """Return a mapping of season year to partition path."""
        return {
            int(name.removeprefix(_SEASON_PREFIX)): f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name.startswith(_SEASON_PREFIX)
        }

    def read(self, season_year: int | None = None) -> DataFrame:
        """Read all reports, or scan only the ``season_year`` partition if given."""
        seasons = self.season_folders()
        paths = [
            folder for year, folder in seasons.items() if season_year in (None, year)
        ]
        if not paths:
            return literal_table(self.spark, self.schema)
        df = csv_files.read_csv(self.spark, paths, self.schema, basePath=self.path)
        return df.select(self.schema.names)

    def _write(self, reports: DataFrame, keep_others: bool) -> None:
        partition_cols = ["season_year", *self.split_by]
        writer = conform_to_schema(reports, self.schema).write.partitionBy(
            partition_cols
        )
        header = (
            ",".join(name for name in self.schema.names if name not in partition_cols)
            + "\n"
        )
        write_csv = writer.options(**csv_files.WRITE_OPTIONS).csv
        replace_files(self.spark, self.path, write_csv, "csv", header, keep_others)
