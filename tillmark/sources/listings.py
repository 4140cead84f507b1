"""Directory listings as DataFrames."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from tillmark.functions.text import format_bytes, format_utc_timestamp
from tillmark.sources import filesystem
from tillmark.sources.scratch import materialize

_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)
_FILES_PER_BATCH = 200_000


def list_files(
    spark: SparkSession,
    folder: str,
    *,
    containing: Sequence[str] = (),
    metric: bool = False,
    decimals: int = 1,
) -> DataFrame:
    """Recursively list files whose names contain all given substrings, with size and modification time.

    Matching is case-sensitive and no files are opened. A Spark scan would skip empty files and names starting with
    a dot or an underscore, so rows come directly from the file system listing, in bounded batches.
    """
    batch_dfs = [
        materialize(
            spark.createDataFrame(
                pa.table(
                    dict(zip(_LISTING_SCHEMA.names, zip(*batch))),
                    schema=_LISTING_SCHEMA,
                )
            )
        )
        for batch in batched(
            filesystem.walk_files(spark, folder, containing), _FILES_PER_BATCH
        )
    ]
    listing = (
        reduce(DataFrame.union, batch_dfs)
        if batch_dfs
        else spark.createDataFrame(_LISTING_SCHEMA.empty_table())
    )
    return listing.withColumn("modified", timestamp_millis("modified_ms")).select(
        "file_name",
        "size_bytes",
        format_bytes("size_bytes", metric=metric, decimals=decimals).alias("size_text"),
        format_utc_timestamp("modified").alias("time_text"),
    )
