"""Quarantine handling for invalid input rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.sources import files
from trendmood.workspace import materialize, scratch_path


class InvalidInput(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


@dataclass(frozen=True)
class Quarantine:
    """Quarantines rows with a non-null `error` column.

    Invalid rows are written under `folder`, one subfolder per record type, or dropped if no folder
    is set. With `strict`, any invalid row fails the job instead.
    """

    folder: str | None = None
    strict: bool = False
    load: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Quarantine:
        """Create a temporary quarantine that lasts for the lifetime of the application."""
        return cls(scratch_path(spark, "quarantine"))

    def for_load(self, load_id: str) -> Quarantine:
        """Return a copy bound to `load_id`, so that rerunning the load writes no duplicates."""
        return replace(self, load=load_id)

    def screen(self, df: DataFrame, record_type: str) -> DataFrame:
        """Quarantine invalid rows and return the valid ones. The input is computed only once."""
        if self.folder or self.strict:
            df = materialize(df, record_type)
            self.hold(df, record_type)
        return df.filter(F.isnull("error")).drop("error")

    def hold(self, df: DataFrame, record_type: str) -> None:
        """Quarantine the rows of `df` that have an error.

        Without a load ID, only rows that are not already quarantined are added, so a job can be
        safely rerun on the same or additional input.
        """
        spark = df.sparkSession
        invalid_df = df.filter(F.isnotnull("error"))
        if self.strict:
            example = invalid_df.first()
            if example:
                raise InvalidInput(f"invalid row among {record_type}: {example}")
        elif self.folder:
            parent = f"{self.folder}/{record_type}"
            name = self.load or files.unique_name("load")
            if not self.load and files.list_names(spark, parent):
                reader = spark.read.schema(invalid_df.schema).option(
                    "recursiveFileLookup", True
                )
                invalid_df = invalid_df.exceptAll(reader.parquet(parent))
            if not files.exists(spark, f"{parent}/{name}"):
                # Rebalance to avoid small files, as each task has only a few invalid rows.
                files.publish(
                    spark, parent, name, invalid_df.hint("rebalance").write.parquet
                )

    def read(self, spark: SparkSession, record_type: str) -> DataFrame:
        """Read all quarantined rows of the given record type."""
        return spark.read.option("recursiveFileLookup", True).parquet(
            f"{self.folder}/{record_type}"
        )


DROP_INVALID = Quarantine()
