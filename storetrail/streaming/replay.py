"""Backfill a new streaming job's tables from historical records."""

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, struct, unix_micros, when
from pyspark.sql.types import StructType

from storetrail.sources.files import Location, escape_glob
from storetrail.streaming.feed import FeedJob, read_feed
from storetrail.workspace import create_scratch_folder


def replay(job: FeedJob, records_df: DataFrame, batches: int) -> None:
    """Replay stored access records through ``job`` in arrival order, split into ``batches`` of roughly equal size.

    The job is stopped after each batch and resumed from its checkpoint, as in a scheduled run.
    It can then continue with the live feed.
    """
    if Location(job.spark, job.checkpoints).exists():
        raise FileExistsError(
            f"The job in {job.folder} has run before, and would take the same history as new."
        )
    with create_scratch_folder(job.spark, "feed") as staging_folder:
        batched_df = records_df.select(
            *_required_columns(job, records_df.schema),
            _batch_number(records_df, batches).alias("batch"),
        )
        batched_df.write.partitionBy("batch").parquet(staging_folder, mode="append")
        for batch_id in range(batches):
            available_batch_ids = ",".join(map(str, range(batch_id + 1)))
            job.catch_up(
                read_feed(
                    job.spark,
                    f"{escape_glob(staging_folder)}/batch={{{available_batch_ids}}}",
                )
            )


def _batch_number(records_df: DataFrame, batches: int) -> Column:
    arrival_micros = unix_micros("arrived_at")
    quantiles = [(batch_id + 1) / batches for batch_id in range(batches)]
    upper_bounds = (
        records_df.select(
            percentile_approx(arrival_micros, quantiles, 100 * batches)
        ).first()[0]
        or []
    )
    return sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )


def _required_columns(
    job: FeedJob, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    """Yield the columns needed by the job or its side tables. The feed reads omitted columns as null."""
    side_table_conditions = job.side_tables().values()
    for field in schema:
        path = prefix + field.name
        if isinstance(field.dataType, StructType):
            if nested_columns := list(
                _required_columns(job, field.dataType, f"{path}.")
            ):
                yield struct(*nested_columns).alias(field.name)
        elif path in job.fields:
            yield col(path)
        elif side_table_conditions:
            yield when(reduce(or_, side_table_conditions), col(path)).alias(field.name)
