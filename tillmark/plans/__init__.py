"""Batch jobs, grouped by domain.

Every job is called as ``job(spark, data_dir, **options)`` and returns a DataFrame. Jobs that write
output take ``out_dir``. Each job with an exact result has a ``.sql`` file next to its code with the
reference query for that result; see ``definitions``.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])


def job(function: Job) -> Job:
    """Mark a function as a job, exposing it as a CLI command."""
    function.is_job = True
    return function


def storing_job(function: Job) -> Job:
    """Mark a function as a job that writes output. The CLI requires an output location to run it."""
    function.stores_results = True
    return job(function)
