"""Control totals recorded with a stored stage, so the next stage can be validated without rescanning it."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from tillmark.operators.quality import CheckFailed
from tillmark.sources.outputs import Table
from tillmark.sources.workspace import Run

Totals = Mapping[str, str]

_TOTAL_EXPRESSIONS = {
    "row_count": "count(*)",
    "amount": "sum(amount)",
    "return_amount": "sum(return_amount)",
}


def _aggregates() -> list[Column]:
    return [expr(sql).alias(name) for name, sql in _TOTAL_EXPRESSIONS.items()]


def _serialize_totals(metrics: Mapping[str, object]) -> Totals:
    return {name: str(metrics[name]) for name in _TOTAL_EXPRESSIONS}


def get_totals(table: Table) -> Totals:
    """Return a table's recorded totals, or compute them if absent, as with incrementally merged tables."""
    return table.properties().get("totals") or _serialize_totals(
        table.read().agg(*_aggregates()).first()
    )


def stage_with_totals(
    run: Run,
    table: Table,
    build: Callable[[], DataFrame],
    expected: Callable[[], Totals] = dict,
    **properties: Any,
) -> DataFrame:
    """Call ``Run.stage``, collecting totals during the write and committing only if they match ``expected``."""
    observation = Observation()

    def validate_totals(written: DataFrame) -> dict[str, Totals]:
        totals = _serialize_totals(observation.get)
        for name, expected_total in expected().items():
            if totals[name] != expected_total:
                raise CheckFailed(
                    f"writing {table.path} changed the {name} from {expected_total} to {totals[name]}"
                )
        return {"totals": totals}

    return run.stage(
        table,
        lambda: build().observe(observation, *_aggregates()),
        validate_totals,
        **properties,
    )
