"""Reports on relationships between datasets, inferred from the callers that access them.

A dataset is identified by its account followed by its container and top-level folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from storetrail.functions.requests import (
    COMMITS,
    DOWNLOADS,
    dataset,
    has_caller,
    has_time,
    is_operation,
    succeeded,
)
from storetrail.functions.times import MINUTE, periods_since, utc_date
from storetrail.operators.components import connected_components
from storetrail.operators.filters import where_computed
from storetrail.operators.itemsets import frequent_itemsets
from storetrail.operators.joins import join_groups, join_in_tiles
from storetrail.operators.paths import find_nearest_sources
from storetrail.workspace import snapshot


def workload_groups(requests: DataFrame) -> DataFrame:
    """Group callers and datasets by connected component of the caller-dataset access graph.

    Groups share no data, so each can be migrated or tuned independently. The group ID is its minimum dataset name.
    """
    edges_df = _dataset_requests(requests).select(
        concat(lit("caller:"), "caller_host").alias("a"),
        concat(lit("dataset:"), "dataset").alias("b"),
    )
    node_kind = substring_index("node", ":", 1)
    nodes_df = connected_components(edges_df.distinct()).select(
        node_kind.alias("node_kind"),
        substr("node", length(node_kind) + 2).alias("node_name"),
        "component",
    )
    nodes_df = snapshot(nodes_df, "groups")
    is_dataset = col("node_kind") == "dataset"
    groups_df = nodes_df.groupBy("component").agg(
        F.min(when(is_dataset, col("node_name"))).alias("group_id"),
        count_if(~is_dataset).alias("group_callers"),
        count_if(is_dataset).alias("group_datasets"),
    )
    return join_groups(nodes_df, groups_df, ["component"]).drop("component")


def data_flows(requests: DataFrame, max_gap: int = 10 * MINUTE) -> DataFrame:
    """Infer lineage edges where a caller reads dataset ``source`` and then writes ``target`` within ``max_gap``.

    To avoid joining individual reads to writes, requests are grouped into time buckets of width ``max_gap``,
    keeping only each dataset's first and last read and write. Within a bucket, the first read must not be after
    the last write. Across adjacent buckets, the first write must be within ``max_gap`` of the last read.
    """
    read_micros, write_micros = (
        when(is_operation(*operations), col("request_micros"))
        for operations in (DOWNLOADS, COMMITS)
    )
    buckets_df = (
        _dataset_requests(
            requests.filter(is_operation(*DOWNLOADS, *COMMITS) & has_time())
        )
        .groupBy(
            "caller_host",
            periods_since("request_time", max_gap).alias("cell"),
            "dataset",
        )
        .agg(
            F.min(read_micros).alias("first_read"),
            F.max(read_micros).alias("last_read"),
            F.min(write_micros).alias("first_write"),
            F.max(write_micros).alias("last_write"),
        )
    )
    buckets_df = snapshot(buckets_df, "cells")

    def select_accesses(access_type: str, dataset_alias: str) -> DataFrame:
        return buckets_df.select(
            "caller_host",
            "cell",
            col("dataset").alias(dataset_alias),
            f"first_{access_type}",
            f"last_{access_type}",
        ).dropna()

    reads_df = select_accesses("read", "source").withColumn(
        "ahead", explode(lit([0, 1]))
    )
    write_follows_read = when(
        col("ahead") == 0, col("first_read") <= col("last_write")
    ).otherwise(col("first_write") - col("last_read") <= max_gap)
    return (
        reads_df.withColumn("cell", col("cell") + col("ahead"))
        .transform(
            join_in_tiles, select_accesses("write", "target"), ["caller_host", "cell"]
        )
        .filter(write_follows_read & (col("source") != col("target")))
        .select("source", "target")
        .distinct()
    )


def data_flow_depth(requests: DataFrame, max_gap: int = 10 * MINUTE) -> DataFrame:
    """Compute each dataset's in-degree and distance from the nearest root source in the lineage graph."""
    edges_df = snapshot(data_flows(requests, max_gap).toDF("tail", "head"), "flows")
    return find_nearest_sources(edges_df).toDF(
        "dataset", "fed_by", "depth", "nearest_source"
    )


def datasets_read_together(
    requests: DataFrame, min_support_count: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or three datasets, where a basket is the datasets one caller reads in a day."""
    basket_key = struct("caller_host", utc_date("request_time").alias("date"))
    reads_df = _dataset_requests(requests.filter(is_operation(*DOWNLOADS) & has_time()))
    basket_items_df = snapshot(
        reads_df.select(
            basket_key.alias("basket"), col("dataset").alias("item")
        ).distinct(),
        "baskets",
    )
    total_baskets = basket_items_df.select(count_distinct("basket")).scalar()
    return frequent_itemsets(basket_items_df, 3, min_support_count).select(
        *(
            get("items", index).alias(f"dataset_{suffix}")
            for index, suffix in enumerate("abc")
        ),
        "baskets",
        (col("baskets") / total_baskets).alias("basket_share"),
    )


def _dataset_requests(requests: DataFrame) -> DataFrame:
    """Add a ``dataset`` column and keep successful requests that have both a caller and a dataset."""
    accesses_df = requests.filter(succeeded() & has_caller()).withColumn(
        "dataset", concat("account", dataset("object_path"))
    )
    return where_computed(accesses_df, col("dataset").isNotNull())
