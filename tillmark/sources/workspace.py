"""Job output workspaces, and runs that can resume after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark import __version__
from tillmark.sources import filesystem
from tillmark.sources.inputs import read_table, table_path
from tillmark.sources.outputs import Audit, CsvExport, Output, Table
from tillmark.sources.scratch import scratch_path

log = logging.getLogger(__name__)


class Workspace:
    """Named outputs under ``out_dir``. Defaults to scratch storage, which lasts until the process exits."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = str(out_dir or scratch_path(spark))

    def table(self, name: str, partition: str | None = None) -> Table:
        """Return the Parquet table at ``tables/<name>``."""
        return Table(self.spark, f"{self.path}/tables/{name}", partition)

    def stored(self, name: str) -> Table:
        """Return an existing table with the partitioning it was written with."""
        if not (properties := self.table(name).properties()):
            raise FileNotFoundError(
                f"no table named {name} has been written in {self.path}"
            )
        return self.table(name, properties["partition"])

    def read(self, name: str, data_dir: str | None = None) -> DataFrame:
        """Read the current rows of a workspace table, falling back to the input table in ``data_dir``.

        A table maintained by a streaming feed may contain superseded rows. Its ``current_rows`` property
        then holds the SQL query over ``{rows}`` that filters them out.
        """
        if data_dir and not self.table(name).exists():
            return read_table(self.spark, data_dir, name)
        table = self.stored(name)
        dedup_sql = table.properties().get("current_rows")
        return (
            self.spark.sql(dedup_sql, rows=table.read()) if dedup_sql else table.read()
        )

    def csv(self, name: str, compression: str | None = None) -> CsvExport:
        """Return the CSV export at ``exports/<name>``. ``compression``, such as 'gzip', is only needed for writes."""
        return CsvExport(self.spark, f"{self.path}/exports/{name}", compression)

    def model(self, name: str) -> Output:
        """Return the saved model output at ``models/<name>``."""
        return Output(self.spark, f"{self.path}/models/{name}")

    def query(self, name: str) -> Output:
        """Return the saved query output at ``queries/<name>``."""
        return Output(self.spark, f"{self.path}/queries/{name}")


class Run:
    """A resumable job run, identified by a fingerprint of its input tables, arguments and package version.

    Each stage's output is committed with this fingerprint (``mark``). A rerun skips stages whose fingerprint
    matches, and rebuilds them if an input or argument has changed. With a ``run_id``, the run reuses
    only outputs written under the same ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[str],
        run_id: str = "",
        **arguments: Any,
    ):
        # Fail fast on an invalid input, rather than hours later in the stage that reads it.
        for table in tables:
            read_table(spark, data_dir, table)
        fingerprint = (
            filesystem.fingerprint(
                spark, [table_path(data_dir, table) for table in tables]
            )
            if tables
            else None
        )
        run_signature = repr((__version__, fingerprint, sorted(arguments.items())))
        self.mark = {
            "made_from": hashlib.sha256(run_signature.encode()).hexdigest()[:16]
        }
        if run_id:
            self.mark["run_id"] = run_id

    @classmethod
    def following(cls, *upstream: Output, run_id: str = "") -> "Run":
        """Create a run whose only inputs are the current versions of the ``upstream`` outputs."""
        return cls(
            upstream[0].spark,
            "",
            [],
            run_id,
            versions=[output.current().folders for output in upstream],
        )

    def finished(self, output: Output) -> bool:
        """Return whether ``output`` is already up to date for this run."""
        return self.mark.items() <= output.properties().items()

    def stage(
        self,
        table: Table,
        build_fn: Callable[[], DataFrame],
        audit: Audit | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Return the rows of ``table``, first creating or replacing it from ``build_fn()`` unless it is up to date."""
        if self.finished(table):
            log.info("continuing from %s", table.path)
            return table.read()
        log.info("writing %s", table.path)
        return table.replace(build_fn(), audit=audit, **self.mark, **properties)
