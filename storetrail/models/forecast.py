"""Hourly request forecasts per account."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from storetrail.functions.numbers import sum_or_zero
from storetrail.functions.times import HOUR, Instant, as_utc, epoch_micros
from storetrail.reports.capacity import hourly_counts
from storetrail.workspace import checkpoint

# Weight of the pooled seasonality prior, expressed in hours of an account's own observations.
_POOLED_HOURS = 6


def forecast_hourly_requests(
    requests: DataFrame, start: Instant, history: int, horizon: int
) -> DataFrame:
    """Train on ``history`` hours beginning at ``start`` and forecast the next ``horizon`` hours.

    The forecast is the account's mean (``baseline``) times seasonal factors for hour of day and for
    weekday or weekend. Each factor is shrunk towards the pooled factor across all accounts, which stabilises
    it when history is short. ``actual`` is the logged request count for the hour and is not used in the forecast.
    """
    times = [
        as_utc(start) + timedelta(hours=hour_no) for hour_no in range(history + horizon)
    ]
    seasonal_slots = {
        "by_hour": [time.hour for time in times],
        "by_day": [int(time.weekday() >= 5) for time in times],
    }
    hour_no = col("hour_no").cast("int")
    count = col("requests")
    training_count = when(hour_no < history, count)

    counts = hourly_counts(requests, start, history + horizon).withColumns(
        {name: _array_literal(slots)[hour_no] for name, slots in seasonal_slots.items()}
    )
    accounts = counts.groupBy("account").agg(
        F.sum(training_count).alias("past"),
        map_from_entries(
            collect_list(when(hour_no >= history, struct(hour_no, count)))
        ).alias("future"),
        *(
            array(
                *(
                    sum_or_zero(when(col(name) == slot, training_count))
                    for slot in range(max(slots) + 1)
                )
            ).alias(name)
            for name, slots in seasonal_slots.items()
        ),
    )
    accounts = checkpoint(accounts.filter(col("past") > 0))
    pooled_totals = accounts.agg(
        *(
            array(
                *(sum_or_zero(col(name)[slot]) for slot in range(max(slots) + 1))
            ).alias(name)
            for name, slots in seasonal_slots.items()
        )
    ).first()

    forecast = baseline = col("past") / history
    for name, slots in seasonal_slots.items():
        observed_hours = [slots[:history].count(slot) for slot in range(max(slots) + 1)]
        mean = sum(pooled_totals[name]) / history
        priors = [
            total / hours / mean if hours and mean else 1.0
            for total, hours in zip(pooled_totals[name], observed_hours)
        ]
        slot = _array_literal(slots)[hour_no]
        weighted_sum = col(name)[slot] / baseline + lit(priors)[slot] * _POOLED_HOURS
        forecast = (
            forecast
            * weighted_sum
            / (_array_literal(observed_hours)[slot] + _POOLED_HOURS)
        )

    return accounts.withColumn(
        "hour_no", explode(sequence(lit(history), lit(history + horizon - 1)))
    ).select(
        "account",
        timestamp_micros(hour_no * HOUR + epoch_micros(start)).alias("hour_start"),
        coalesce(col("future")[hour_no], lit(0)).alias("actual"),
        baseline.alias("baseline"),
        forecast.alias("forecast"),
    )


def _array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
