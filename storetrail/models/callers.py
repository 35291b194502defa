"""Unsupervised clustering and supervised classification of callers by request behaviour."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    when,
)

from storetrail.functions.requests import DELETES, has_caller, in_category, is_operation
from storetrail.functions.times import Instant, as_utc
from storetrail.session import run_concurrently
from storetrail.workspace import checkpoint

# The operations whose mix defines a caller's type.
OPERATION_SHARES = {
    "read_file_share": "ReadFile",
    "get_blob_share": "GetBlob",
    "path_status_share": "GetPathStatus",
    "append_share": "AppendFile",
    "flush_share": "FlushFile",
    "put_blob_share": "PutBlob",
}

_CALLERS_PER_TASK = 20_000


def cluster_callers(
    requests: DataFrame,
    num_clusters: int = 6,
    min_requests: int = 10,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster callers with at least ``min_requests`` requests by operation mix using k-means.

    Keeps the best of ``num_runs`` initialisations, since a single run can converge to a poor local optimum.
    """
    callers = (
        requests.filter(has_caller())
        .groupBy("caller_host")
        .agg(
            count("*").alias("requests"),
            *(
                _share(is_operation(operation)).alias(name)
                for name, operation in OPERATION_SHARES.items()
            ),
        )
        .filter(col("requests") >= min_requests)
    )
    callers = _repartition_deterministically(checkpoint(callers))
    if callers.isEmpty():
        return callers.withColumn("cluster_id", lit(0))
    points = callers.withColumn("features", array_to_vector(array(*OPERATION_SHARES)))
    # The default solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_clusters, solver="row", predictionCol="cluster_id")
    models = run_concurrently(
        requests.sparkSession,
        lambda seed: kmeans.fit(points, {kmeans.seed: seed}),
        range(num_runs),
    )
    # Round the cost so that floating-point noise in distributed sums cannot break ties between equal fits.
    best_model = min(
        models.values(), key=lambda model: float(f"{model.summary.trainingCost:.6g}")
    )
    return best_model.transform(points).drop("features")


def classify_caller_workload(
    requests: DataFrame, caller_labels: DataFrame, train_before: Instant
) -> DataFrame:
    """Predict each caller's workload with a random forest trained on labels assigned before ``train_before``.

    Later labels are held out and returned with ``data_split`` 'test' so that the predictions can be evaluated.
    """
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("labelled_on") < as_utc(train_before).date(), "train")
        .otherwise("test")
    )
    callers = checkpoint(
        requests.filter(has_caller())
        .groupBy("caller_host")
        .agg(count("*").alias("requests"), array(*_caller_features()).alias("features"))
        .join(
            caller_labels.withColumnRenamed("workload", "label"), "caller_host", "left"
        )
        .select(
            "caller_host", "requests", "label", split.alias("data_split"), "features"
        )
    ).withColumn("features", array_to_vector("features"))

    training = callers.filter(col("data_split") == "train")
    # Safe to collect: the workload types are a short list maintained by analysts.
    classes = sorted(
        label for (label,) in training.select("label").distinct().collect()
    )
    if len(classes) < 2:
        predicted = lit(classes[0] if classes else None).cast("string")
    else:
        target = (array_position(lit(classes), col("label")) - 1).cast("double")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        examples = _repartition_deterministically(
            training.select(
                "caller_host", "features", target.alias("class", metadata=metadata)
            )
        )
        # Some manual labels are wrong; a minimum leaf size keeps the trees from overfitting to them.
        forest = RandomForestClassifier(
            labelCol="class", numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=0
        )
        callers = forest.fit(examples).transform(callers)
        predicted = lit(classes)[col("prediction").cast("int")]
    return callers.select(
        "caller_host", "requests", "label", "data_split", predicted.alias("predicted")
    )


def _caller_features() -> Sequence[Column]:
    """Return the per-caller feature aggregates. They only sum integers, so results do not depend on row order."""
    conditions = [
        *(is_operation(operation) for operation in OPERATION_SHARES.values()),
        is_operation("CreatePathFile"),
        is_operation("GetBlobProperties"),
        is_operation("ListBlobs", "ListFilesystemDir"),
        is_operation(*DELETES),
        in_category("read"),
        in_category("write"),
        *(col("status_code") == status for status in (206, 304, 404)),
        col("conditions_used").isNotNull(),
    ]
    sizes = [col("response_body_size"), col("request_body_size")]
    avg_log_sizes = [avg(when(size > 0, length(F.bin(size)))) for size in sizes]
    return [
        *map(_share, conditions),
        *(coalesce(avg_log_size, lit(0.0)) for avg_log_size in avg_log_sizes),
    ]


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _repartition_deterministically(callers: DataFrame) -> DataFrame:
    """Repartition and sort so that the layout depends only on the data. The input is read twice.

    Spark ML estimators draw random numbers per row, so seeded fits are only reproducible with the same layout.
    """
    num_partitions = callers.count() // _CALLERS_PER_TASK + 2
    return checkpoint(
        callers.repartition(num_partitions, "caller_host").sortWithinPartitions(
            "caller_host"
        )
    )
