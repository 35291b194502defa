"""Predefined plans: job entry points that take a SparkSession and a data directory and return a DataFrame.

The data directory contains the input tables as ``<name>.parquet``. Each plan reads the tables it needs and
passes them to the job. Plans that write output accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from storetrail.plans import (
    behaviour,
    delivery,
    estimates,
    ingest,
    savings,
    sharing,
    streams,
    traffic,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            sharing,
            delivery,
            traffic,
            behaviour,
            savings,
            streams,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
