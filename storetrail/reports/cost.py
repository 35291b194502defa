"""Cost reports based on the prices in effect at request time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, lead, try_divide

from storetrail.functions.numbers import GIB, sum_or_zero
from storetrail.functions.times import utc_date
from storetrail.operators.joins import broadcast_if_small
from storetrail.operators.ranking import rank_by_weight
from storetrail.sources.tables import DERIVED_FIELDS

REQUESTS_PER_PRICE = 10_000

_PRICED_FIELDS = ("request_time", "operation_name", "response_body_size")


def billable_requests(requests: DataFrame, *billing_keys: str) -> DataFrame:
    """Deduplicate requests, ignoring arrival time, and select ``billing_keys`` and the columns needed for pricing."""
    log_cols = [
        name
        for name in requests.columns
        if name not in {"arrived_at", *billing_keys, *DERIVED_FIELDS}
    ]
    return (
        requests.select(*billing_keys, *log_cols)
        .distinct()
        .select(*billing_keys, *_PRICED_FIELDS)
    )


def with_prices(requests: DataFrame, operation_prices: DataFrame) -> DataFrame:
    """Join each request to its operation's price as of ``request_time``. Unmatched requests are marked 'unpriced'."""
    price_window = Window.partitionBy("priced_operation").orderBy("valid_from")
    price_periods_df = operation_prices.withColumnRenamed(
        "operation_name", "priced_operation"
    ).withColumn("valid_until", lead("valid_from").over(price_window))
    request_time = col("request_time")
    valid_until = col("valid_until")
    join_conditions = [
        col("operation_name") == col("priced_operation"),
        request_time >= col("valid_from"),
        valid_until.isNull() | (request_time < valid_until),
    ]
    priced_df = requests.join(
        broadcast_if_small(price_periods_df), join_conditions, "left"
    )
    return priced_df.drop("priced_operation", "valid_from", "valid_until").fillna(
        {"price_class": "unpriced"}
    )


def request_cost() -> Column:
    """Return an aggregate expression for the total per-request charges of priced requests."""
    return sum_or_zero("price_per_10k").cast("double") / REQUESTS_PER_PRICE


def transfer_cost() -> Column:
    """Return an aggregate expression for the total charges on the response bytes of priced requests."""
    return _transfer_charges().cast("double") / GIB


def transaction_cost(requests: DataFrame, operation_prices: DataFrame) -> DataFrame:
    """Compute request and data transfer costs per account, date and price class."""
    return (
        with_prices(billable_requests(requests, "account"), operation_prices)
        .groupBy(
            "account", utc_date("request_time").alias("request_date"), "price_class"
        )
        .agg(
            count("*").alias("requests"),
            request_cost().alias("request_cost"),
            transfer_cost().alias("transfer_cost"),
            (request_cost() + transfer_cost()).alias("total_cost"),
        )
    )


def caller_cost_ranking(requests: DataFrame, operation_prices: DataFrame) -> DataFrame:
    """Rank all callers of each share by descending cost, with the cumulative fraction of the share's total cost.

    Costs are compared as exact decimals over a common denominator, so rounding cannot break ties.
    """
    scaled_cost = (
        sum_or_zero("price_per_10k") * GIB + _transfer_charges() * REQUESTS_PER_PRICE
    )
    caller_costs_df = (
        with_prices(
            billable_requests(requests, "share_name", "caller_host"), operation_prices
        )
        .groupBy("share_name", "caller_host")
        .agg(count("*").alias("requests"), scaled_cost.alias("scaled_cost"))
    )
    cumulative_cost, total_cost = (
        col(name).cast("double") for name in ("weight_so_far", "key_weight")
    )
    return rank_by_weight(
        caller_costs_df, ["share_name"], "scaled_cost", [asc_nulls_last("caller_host")]
    ).select(
        "share_name",
        "caller_host",
        "requests",
        (col("scaled_cost").cast("double") / (GIB * REQUESTS_PER_PRICE)).alias("cost"),
        col("rank").alias("cost_rank"),
        try_divide(cumulative_cost, total_cost).alias("cumulative_share"),
    )


def _transfer_charges() -> Column:
    return sum_or_zero(col("price_per_gib") * col("response_body_size"))
