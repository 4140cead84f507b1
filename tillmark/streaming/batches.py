"""Streaming file sources and exactly-once micro-batch writes to stored tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmark.sources import filesystem
from tillmark.sources.inputs import SCHEMAS, STRICT_READ_OPTIONS
from tillmark.sources.outputs import Merge, Table

BATCHES_PER_COMPACTION = 6
_SMALL_WRITE_BYTES = 64 << 10


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream, using the schema of the given input table."""
    if filesystem.is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        **STRICT_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).parquet(path)


def _select_folders_to_compact(table: Table) -> list[str]:
    """Select the folders of recent writes for size-tiered compaction into the next batch, once there are enough.

    A large write is skipped until later writes total half its size, which limits write amplification.
    """
    writes = [
        (name, list(folders))
        for name, folders in groupby(table.current().folders, lambda f: f.split("/")[0])
    ]
    if len(writes) + 1 < BATCHES_PER_COMPACTION:
        return []
    selected, total_bytes = [], 0
    for name, folders in reversed(writes):
        size_bytes = filesystem.get_size_bytes(table.spark, f"{table.path}/{name}")
        if selected and size_bytes > max(2 * total_bytes, _SMALL_WRITE_BYTES):
            break
        selected.append(folders)
        total_bytes += size_bytes
    return (
        [folder for folders in selected for folder in folders]
        if len(selected) + 1 >= BATCHES_PER_COMPACTION
        else []
    )


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a ``stream``. Writes are idempotent: tables that already committed the batch are skipped."""

    rows: DataFrame
    number: int
    stream: str

    def _is_new_to(self, table: Table) -> bool:
        properties = table.properties()
        if properties.get("stream", self.stream) != self.stream:
            raise RuntimeError(
                f"{table.path} was filled by another stream; restore its checkpoint or use a new table"
            )
        return self.number > properties.get("batch", -1)

    def append(
        self, table: Table, rows: DataFrame, current_rows: str | None = None
    ) -> None:
        """Run ``Table.append`` idempotently, periodically compacting small files from earlier batches.

        ``current_rows`` is a SQL query that filters superseded rows out of ``{rows}``. It is applied both on read
        and during compaction.
        """

        def compact(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            combined_df = incoming_df.unionByName(existing_df)
            return (
                combined_df.sparkSession.sql(current_rows, rows=combined_df)
                if current_rows
                else combined_df
            )

        if self._is_new_to(table):
            properties = {
                "stream": self.stream,
                "batch": self.number,
                "current_rows": current_rows,
            }
            table.append(
                rows,
                absorbing=_select_folders_to_compact(table),
                merge=compact,
                **properties,
            )

    def upsert(self, table: Table, updates_df: DataFrame, merge: Merge) -> None:
        """Run ``Table.upsert`` idempotently."""
        if self._is_new_to(table):
            table.upsert(updates_df, merge, stream=self.stream, batch=self.number)


def start(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The checkpoint is stored inside ``table``, as neither is usable alone.

    With a trigger ``interval`` such as '1 minute' the query keeps running; otherwise it stops once it has caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{table.path}/_checkpoint"

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        query_metadata = json.loads(
            filesystem.read_text(table.spark, f"{checkpoint}/metadata")
        )
        process_batch(MicroBatch(rows, batch_id, query_metadata["id"]))

    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
