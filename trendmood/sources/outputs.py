"""Versioned outputs that are fully replaced on each run.

Each version is a numbered subfolder that becomes visible only once it is complete. The highest
number is the current version, so other tools can find it by listing the folder.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmood.sources import files


class OutputFolder:
    """A folder of numbered output versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._newest: files.OwnedPath | None = None
        self._superseded: deque[tuple[float, files.OwnedPath]] = deque()
        self.path = path

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Write the next version with `write_fn` and return its path.

        Also deletes this instance's versions that have been superseded for the retention period.
        """
        name = f"{self._current_number() + 1:012d}"
        previous = self._newest
        self._newest = files.publish(self._spark, self.path, name, write_fn)
        now = time.monotonic()
        retention = files.retention_seconds(self._spark)
        if previous:
            self._superseded.append((now, previous))
        while self._superseded and now - self._superseded[0][0] >= retention:
            self._superseded.popleft()[1].remove()
        return self._newest.path

    def is_empty(self) -> bool:
        return not self._current_number()

    def current(self) -> str:
        """Return the path of the latest version."""
        version = self._current_number()
        if not version:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return f"{self.path}/{version:012d}"

    def _current_number(self) -> int:
        names = files.list_names(self._spark, self.path)
        return max((int(name) for name in names if name.isdecimal()), default=0)


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as the current Parquet table of an output folder and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        OutputFolder(spark, path).publish(df.write.parquet)
    )


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current Parquet table of an output folder."""
    return spark.read.parquet(OutputFolder(spark, path).current())
