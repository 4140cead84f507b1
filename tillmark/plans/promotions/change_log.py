"""Change data capture (CDC) log of source changes to the promotions table since its export."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillmark.operators.frames import join_null_safe
from tillmark.operators.promotions import PROMOTION_KEY, revised_promotions
from tillmark.operators.ranking import descending, first_per_key
from tillmark.sources.inputs import read_table
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Run, Workspace


class ChangeLog:
    """Accepted changes, stored in the ``promotion_revisions`` table. Each load with new changes creates a revision.

    The log is tied to one promotions export. A new export is assumed to include the changes and starts a new log.
    """

    def __init__(self, workspace: Workspace, data_dir: str):
        self.table = workspace.table("promotion_revisions")
        self.data_dir = data_dir

    @cached_property
    def export(self) -> Run:
        """The run identifying the promotions export that the changes apply to."""
        return Run(self.table.spark, self.data_dir, ["promotions"])

    def revision(self) -> int:
        """Return the latest revision number, where 0 is the unmodified export."""
        return (
            self.table.current().number
            if self.table.exists() and self.export.finished(self.table)
            else 0
        )

    def add(self, load: DataFrame) -> None:
        """Log the latest change per key if it is newer than any logged one. Ignore duplicate and stale changes."""
        updates = first_per_key(load, PROMOTION_KEY, descending("change_id"))
        revision = self.revision()
        if revision:
            max_ids = (
                self.table.read()
                .groupBy(*PROMOTION_KEY)
                .agg(F.max("change_id").alias("known"))
            )
            updates = join_null_safe(updates, max_ids, PROMOTION_KEY, "left").filter(
                "(change_id <= known) IS NOT TRUE"
            )
        updates = materialize(
            updates.select(
                *load.columns, lit(self.table.current().number + 1).alias("revision")
            )
        )
        if not updates.isEmpty():
            (self.table.append if revision else self.table.replace)(
                updates, **self.export.mark
            )

    def promotions(self, revision: int) -> DataFrame:
        """Return a full snapshot of the promotions table as of ``revision``."""
        exported = read_table(self.table.spark, self.data_dir, "promotions")
        if not revision:
            return exported
        return revised_promotions(
            exported, self.table.read().filter(f"revision <= {revision}")
        )

    def changed_between(self, from_rev: int, to_rev: int) -> DataFrame:
        """Return the before and after images of the promotions that changed between two revisions."""
        changed_keys = (
            self.table.read()
            .filter(f"revision > {from_rev} AND revision <= {to_rev}")
            .select(*PROMOTION_KEY)
        )
        snapshots = self.promotions(from_rev).unionByName(self.promotions(to_rev))
        return join_null_safe(snapshots, changed_keys, PROMOTION_KEY, "left_semi")
