"""Expected server latency by operation and payload size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    length,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from storetrail.functions.numbers import MIB
from storetrail.functions.requests import has_time, succeeded
from storetrail.functions.times import Instant, hour_start, timestamp_literal
from storetrail.operators.joins import broadcast_if_small
from storetrail.workspace import checkpoint

_MOMENTS = ("w", "wx", "wxx", "wy", "wxy")


class LatencyModel:
    """Per-operation linear model (fixed overhead plus time per byte), fitted to minimise relative error.

    Requests are aggregated to a geometric mean per operation and size bucket, which is robust to outliers,
    and a line is fitted to those means in closed form. To handle rare and unseen operations, each one also
    gets a prior pooled across all operations, with the weight of a single request.
    """

    def __init__(self, training: DataFrame):
        x, y = col("x"), col("y")
        weight = col("n") / (y * y)
        terms = (weight, weight * x, weight * x * x, weight * y, weight * x * y)
        self._moments = checkpoint(
            training.groupBy(
                "operation_name", length(F.bin(greatest("payload_bytes", lit(0))))
            )
            .agg(
                count("*").alias("n"),
                avg(_payload_mib()).alias("x"),
                exp(avg(log1p("server_latency_ms"))).alias("y"),
            )
            .groupBy("operation_name")
            .agg(
                F.sum("n").alias("n"),
                *(F.sum(term).alias(name) for name, term in zip(_MOMENTS, terms))
            )
        )
        self._pooled = self._moments.agg(
            *((F.sum(name) / F.sum("n")).alias(name) for name in _MOMENTS)
        ).first()

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``expected_ms`` to rows that have an ``operation_name`` and ``payload_bytes``."""
        priors = [lit(value or 0.0) for value in self._pooled]
        smoothed_moments = [col(name) + prior for name, prior in zip(_MOMENTS, priors)]
        operation_coefs = self._moments.select(
            "operation_name", _fit_line(*smoothed_moments).alias("line")
        )
        coefs = coalesce("line", _fit_line(*priors))
        expected = greatest(
            coefs["overhead"] + coefs["per_mib"] * _payload_mib() - 1, lit(0.0)
        )
        joined = requests.join(
            broadcast_if_small(operation_coefs), "operation_name", "left"
        )
        return joined.select(*requests.columns, expected.alias("expected_ms"))


def measured_requests(requests: DataFrame) -> DataFrame:
    """Return successful requests with a time, operation and latency, adding ``payload_bytes`` (request plus response)."""
    is_valid = (
        succeeded()
        & has_time()
        & col("operation_name").isNotNull()
        & (col("server_latency_ms") >= 0)
    )
    request_bytes, response_bytes = (
        coalesce(name, lit(0)) for name in ("request_body_size", "response_body_size")
    )
    return requests.filter(is_valid).withColumn(
        "payload_bytes", request_bytes + response_bytes
    )


def expected_latencies(requests: DataFrame, train_before: Instant) -> DataFrame:
    """Train on requests before ``train_before`` and predict ``expected_ms`` for the rest."""
    measured = measured_requests(requests)
    is_training = col("request_time") < timestamp_literal(train_before)
    return LatencyModel(measured.filter(is_training)).predict(
        measured.filter(~is_training)
    )


def latency_incidents(
    requests: DataFrame,
    train_before: Instant,
    min_slowdown: float = 1.5,
    z_threshold: float = 4,
) -> DataFrame:
    """Compare actual and expected latency per account and hour, starting at ``train_before``.

    ``slowdown`` is the geometric mean of the ratio of actual to expected latency, so an hour of large transfers
    does not look slow. ``is_incident`` is true if it reaches ``min_slowdown`` and is more than ``z_threshold``
    standard errors above 1 on a log scale, based on the standard deviation of the training residuals.
    """
    measured = measured_requests(requests)
    is_training = col("request_time") < timestamp_literal(train_before)
    residual = log1p("server_latency_ms") - log1p("expected_ms")
    scored = (
        LatencyModel(measured.filter(is_training))
        .predict(measured)
        .withColumn("error", residual)
    )
    residual_stddev = scored.filter(is_training).select(stddev_pop("error")).scalar()
    is_significant = log("slowdown") * sqrt("requests") > residual_stddev * z_threshold
    return (
        scored.filter(~is_training)
        .groupBy("account", hour_start("request_time").alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            avg("server_latency_ms").alias("mean_ms"),
            avg("expected_ms").alias("expected_ms"),
            exp(avg("error")).alias("slowdown"),
        )
        .withColumn(
            "is_incident",
            coalesce((col("slowdown") >= min_slowdown) & is_significant, lit(False)),
        )
    )


def _payload_mib() -> Column:
    return greatest("payload_bytes", lit(0)) / MIB


def _fit_line(w: Column, wx: Column, wxx: Column, wy: Column, wxy: Column) -> Column:
    """Fit a weighted least squares line with a non-negative slope. The slope is 0 if all sizes are equal."""
    determinant = w * wxx - wx * wx
    slope = greatest(
        when(determinant > 1e-9 * w * wxx, try_divide(w * wxy - wx * wy, determinant)),
        lit(0.0),
    )
    return struct(
        try_divide(wy - slope * wx, w).alias("overhead"), slope.alias("per_mib")
    )
