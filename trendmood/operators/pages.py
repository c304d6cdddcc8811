"""Applies a parser to a table of stored HTML pages, in Arrow batches and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from trendmood.functions import markup
from trendmood.functions.markup import Page, make_cached_tag_parser
from trendmood.functions.shipping import register_pickle_by_value
from trendmood.session import limit_arrow_batch_size

register_pickle_by_value(markup.__name__)


def parse_pages(
    pages: DataFrame, parser: Callable[[Page], object], result_type: str
) -> DataFrame:
    """Replace the `html` column with `parsed`, the result of `parser`, or null if `html` is null.

    Spark cannot push filters down through this step, so filter the pages first. A worker holds only
    a few MiB of pages in memory at a time, regardless of partition size.
    """
    limit_arrow_batch_size(pages.sparkSession)
    parsed_field = StructField("parsed", DataType.fromDDL(result_type))
    arrow_type = to_arrow_type(parsed_field.dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_tag = make_cached_tag_parser()
        for batch in batches:
            results = [
                parser(Page(html.as_py(), parse_tag)) if html.is_valid else None
                for html in batch["html"]
            ]
            yield batch.append_column(
                "parsed", pa.array(results, arrow_type)
            ).drop_columns("html")

    return pages.mapInArrow(
        parse_batches, StructType([*pages.drop("html").schema, parsed_field])
    )
