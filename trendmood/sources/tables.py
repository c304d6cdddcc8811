"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmood.sources import files

_PAGES_SCHEMA = (
    "page_id bigint, crawl_id bigint, url string, html string, fetched_at timestamp"
)

SCHEMAS = {
    "corpus_lines": "line_id bigint, corpus string, line string",
    "stopword_lines": "line_no bigint, line string",
    "lexicon": "word string, freq bigint",
    "board_pages": _PAGES_SCHEMA,
    "search_pages": _PAGES_SCHEMA,
    "posts": "post_id bigint, title string, text string, seen_at timestamp",
    "scores": (
        "event_id bigint, title string, sentiment_score double, scored_at timestamp, "
        "arrived_at timestamp"
    ),
    "score_records": (
        "record_offset bigint, topic string, partition_no int, record_key binary, "
        "record_value binary, record_ts timestamp"
    ),
    "snapshot_files": "file_id bigint, written_at timestamp, csv_text string",
}

_MAX_TASKS_PER_SPLIT = 32
_BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_parquet_path(path: str) -> bool:
    """Return whether `path` names a Parquet table, for inputs that may also be text files."""
    return path.rstrip("/").endswith(".parquet")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).to(StructType.fromDDL(schema)).limit(0)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_path(spark, table_path(data_dir, name), name)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process; see `repartition_small_scan`."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across cores by its first column, which should be an ID.

    A few splits give too little parallelism, as most are empty when a file has few row groups. An
    input with at least two splits per core is left unchanged, so cluster size bounds the shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if not 0 < n_splits < 2 * n_cores:
        return df
    return df.repartition(min(n_cores, n_splits * _MAX_TASKS_PER_SPLIT), df.columns[0])


def stream_path(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream existing and new Parquet files from `path` with the schema of the table `name`.

    A backlog is processed in micro-batches sized to the cluster, so a restart loses little work.
    Files are not in event-time order, however. Jobs that close windows must set `whole_backlog` to
    read it in one batch, or the first files would close windows that later files have rows for.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch and not whole_backlog:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_path(spark, table_path(data_dir, name), name)


def split_into_batches(
    df: DataFrame, order: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split `df` into consecutive ranges of roughly equal size, to load a backlog incrementally.

    `order` names a non-null numeric or timestamp column. Range filters are pushed down to the scan.
    """
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = (
        df.agg(F.percentile_approx(order, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for bound in sorted(set(bounds or ())):
        batches.append(df.filter(df[order] <= bound))
        df = df.filter(df[order] > bound)
    return [*batches, df]
