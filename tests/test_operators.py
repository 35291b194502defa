"""Tests comparing skew-safe operators with brute-force results. Slices are narrow so most groups span many of them."""

from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from storetrail.functions.times import SECOND
from storetrail.operators.components import connected_components
from storetrail.operators.intervals import (
    interval_coverage,
    flatten,
    join_points_to_intervals,
    peak_overlap_counts,
)
from storetrail.operators.itemsets import frequent_itemsets
from storetrail.operators.joins import broadcast_if_small, join_groups, join_in_tiles
from storetrail.operators.lookback import with_lookback_columns, trailing_sum
from storetrail.operators.paths import find_nearest_sources
from storetrail.operators.quantiles import exact_percentiles
from storetrail.operators.ranking import (
    flag_first,
    with_global_row_number,
    rank_by_weight,
    top_per_group,
)
from storetrail.operators.running import RunningAggregate, compute_running_aggregates
from storetrail.operators.runs import (
    Measure,
    merge_contiguous_ranges,
    aggregate_segments,
    sessionize,
)
from storetrail.session import overridden
from tests.builders import at, make_df
from tests.comparison import assert_rows, query_plan, collect_rows

KEYS = ("hot", "hot", "hot", "a", "b", None)


@pytest.fixture(autouse=True)
def several_tasks(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs still run across multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def draw() -> Random:
    return Random(11)


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.fixture
def points(draw) -> list[tuple]:
    return [
        (draw.choice(KEYS), draw.randint(-150, 150), draw.randint(0, 9))
        for _ in range(400)
    ]


@pytest.fixture
def spans(draw) -> list[tuple]:
    starts = [(draw.choice(KEYS), draw.randint(-300, 300)) for _ in range(150)]
    return [
        (key, start, start + draw.choice((1, 1, 2, 5, 10, 10, 45)))
        for key, start in starts + starts[:20]
    ]


def make_points_df(spark, points):
    return make_df(spark, "key string, place bigint, value bigint", points)


def make_intervals_df(spark, intervals):
    return make_df(spark, "key string, start bigint, end bigint", intervals)


def make_events_df(spark, points):
    return make_df(
        spark,
        "key string, time timestamp, value bigint",
        [(k, at(seconds=s), v) for k, s, v in points],
    )


def test_running_aggregates_over_preceding_and_following_rows(spark, points):
    aggregates = {
        "so_far": RunningAggregate(F.sum, col("value")),
        "next": RunningAggregate(F.min, col("place"), ahead=True, strict=True),
    }
    expected = [
        (
            key,
            pos,
            sum(v for p, v in rows if p <= pos),
            min((p for p, _ in rows if p > pos), default=None),
        )
        for key, rows in group_by_key(points).items()
        for pos in {p for p, _ in rows}
    ]
    assert_rows(
        compute_running_aggregates(
            make_points_df(spark, points), ["key"], "place", aggregates, slice_width=7
        ),
        expected,
    )


def test_trailing_sum_crosses_slice_boundaries(spark, points):
    totals_df = (
        make_points_df(spark, points)
        .groupBy("key", "place")
        .agg(F.sum("value").alias("value"))
    )
    result_df = with_lookback_columns(
        totals_df,
        ["key"],
        ["place"],
        3,
        lambda window: {"sum": trailing_sum("value", window, 3)},
    )
    expected = [
        (key, pos, sum(v for p, v in rows if pos - 3 < p <= pos))
        for key, rows in group_by_key(points).items()
        for pos in {p for p, _ in rows}
    ]
    assert_rows(result_df.drop("value"), expected)


@pytest.mark.parametrize("slice_width", [None, 13])
def test_percentiles_use_nearest_rank(spark, points, slice_width):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    points_df = make_points_df(spark, [*points, ("hot", None, 0), ("empty", None, 0)])
    expected = [("empty", 0, None, None, None, None)]
    for key, group in group_by_key(points).items():
        sorted_positions = sorted(pos for pos, _ in group)
        ranks = (
            -(-len(sorted_positions) * percentile // 100)
            for percentile in percentiles.values()
        )
        expected.append(
            (
                key,
                sum(value for _, value in group),
                *(sorted_positions[rank - 1] for rank in ranks),
            )
        )
    assert_rows(
        exact_percentiles(
            points_df,
            ["key"],
            "place",
            percentiles,
            {"sum": F.sum("value")},
            slice_width,
        ),
        expected,
    )


def test_sessionize_splits_only_when_gap_is_exceeded(spark, points):
    expected = []
    for key, rows in group_by_key(points).items():
        sessions = []
        for second in sorted(second for second, _ in rows):
            if not sessions or second - sessions[-1][-1] > 4:
                sessions.append([])
            sessions[-1].append(second)
        expected += [
            (key, at(seconds=session[0]), at(seconds=session[-1]), len(session))
            for session in sessions
        ]
    assert_rows(
        sessionize(
            make_events_df(spark, points),
            ["key"],
            "time",
            4 * SECOND,
            {"rows": F.count("*")},
        ),
        expected,
    )


@pytest.mark.parametrize("closing", [False, True])
def test_aggregate_segments_groups_rows_by_boundary(spark, points, closing):
    expected = Counter()
    for key, rows in group_by_key(points).items():
        boundaries = [second for second, value in rows if value < 2]
        for second, _ in rows:
            candidates = [
                boundary
                for boundary in boundaries
                if (boundary >= second if closing else boundary <= second)
            ]
            expected[
                key,
                (
                    at(seconds=(min if closing else max)(candidates))
                    if candidates
                    else None
                ),
            ] += 1
    measures = {"rows": Measure(F.sum, F.count("*"))}
    is_boundary = col("value") < 2
    result_df = aggregate_segments(
        make_events_df(spark, points),
        ["key"],
        "time",
        is_boundary,
        measures,
        closing=closing,
        slice_width=15 * SECOND,
    )
    assert_rows(
        result_df, [(*segment, row_count) for segment, row_count in expected.items()]
    )


def test_contiguous_ranges_merge_into_numbered_runs(spark, draw):
    ranges, offsets = [], Counter()
    for step in range(500):
        key = draw.choice(KEYS)
        offsets[key] = (
            offsets[key] + 10
            if draw.random() < (0.4 if step < 250 else 0.95)
            else draw.randrange(0, 30, 10)
        )
        ranges += [
            (key, at(seconds=step // 2), offsets[key], offsets[key] + 9)
        ] * draw.choice((1, 1, 2))
    expected = []
    for key, rows in group_by_key(ranges).items():
        runs = []
        for row in sorted(set(rows)):
            if not runs or row[1] != runs[-1][-1][2] + 1:
                runs.append([])
            runs[-1].append(row)
        for run_number, run in enumerate(runs, 1):
            (started_at, first, _), (ended_at, _, last) = run[0], run[-1]
            expected.append(
                (key, run_number, started_at, ended_at, first, last, len(run))
            )
    rows = make_df(
        spark, "key string, time timestamp, first bigint, last bigint", ranges
    )
    assert_rows(
        merge_contiguous_ranges(rows, ["key"], "time", slice_width=8 * SECOND), expected
    )


def test_coverage_counts_each_position_once(spark, spans):
    expected = [
        (
            key,
            len(rows),
            sum(end - start for start, end in rows),
            len({p for span in rows for p in range(*span)}),
        )
        for key, rows in group_by_key(spans).items()
    ]
    assert_rows(
        interval_coverage(make_intervals_df(spark, spans), ["key"], slice_width=10),
        expected,
    )


def test_peak_overlap_includes_open_intervals_from_earlier_slices(spark, spans):
    expected = []
    for key, rows in group_by_key(spans).items():
        for _, starts in groupby(
            sorted(start for start, _ in rows), key=lambda start: start // 20
        ):
            overlap_counts = {
                pos: sum(start <= pos < end for start, end in rows) for pos in starts
            }
            expected.append(
                (
                    key,
                    max(overlap_counts, key=overlap_counts.get),
                    max(overlap_counts.values()),
                )
            )
    assert_rows(
        peak_overlap_counts(make_intervals_df(spark, spans), ["key"], slice_width=20),
        expected,
    )


def test_flatten_preserves_overlap_count_per_position(spark, spans):
    flattened_df = flatten(
        make_intervals_df(spark, spans), ["key"], slice_width=20
    ).select("key", "start", "end", "open")
    actual = [
        ((key, pos), count)
        for key, start, end, count in collect_rows(flattened_df)
        for pos in range(start, end)
    ]
    expected = Counter(
        (key, pos) for key, start, end in spans for pos in range(start, end)
    )
    assert len(actual) == len(expected) and dict(actual) == expected


def test_range_join_matches_each_containing_interval_once(spark, points, spans):
    spans = [*spans, ("a", -(2**40), 2**61)]
    joined_df = join_points_to_intervals(
        make_points_df(spark, points), make_intervals_df(spark, spans), ["key"], "place"
    )
    expected = [
        (key, pos, start, end)
        for key, pos, _ in points
        for interval_key, start, end in spans
        if key and key == interval_key and start <= pos < end
    ]
    assert_rows(joined_df.select("key", "place", "start", "end"), expected)


def test_global_row_numbers_are_consecutive_with_many_ties(spark, draw):
    values = [draw.choice((None, 5, 5, draw.randrange(100))) for _ in range(500)]
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    assert_rows(
        with_global_row_number(
            make_df(spark, "value int", zip(values)), ["value"], "number"
        ),
        enumerate(sorted_values, 1),
    )


def test_identical_sort_keys_are_split_across_tasks(spark):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        numbered_df = with_global_row_number(
            spark.range(0, 8000, numPartitions=8).select(lit(1).alias("value")),
            ["value"],
            "number",
        )
    assert (
        max(spark.read.parquet(path).count() for path in numbered_df.inputFiles())
        <= 4000
    )


def test_ranks_and_cumulative_weights_span_partitions(spark, points):
    expected = []
    for key, rows in group_by_key(points).items():
        sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
        weights = [value for _, value in sorted_rows]
        expected += [
            (key, *row, rank, sum(weights[:rank]), sum(weights))
            for rank, row in enumerate(sorted_rows, 1)
        ]
    assert_rows(
        rank_by_weight(make_points_df(spark, points), ["key"], "value", ["place"]),
        expected,
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, points):
    top_df = top_per_group(
        make_points_df(spark, points), ["key"], ["place", "value"], 3, "rank"
    )
    assert "Partial" in query_plan(top_df)
    assert_rows(
        top_df,
        [
            (k, *row, n)
            for k, rows in group_by_key(points).items()
            for n, row in enumerate(sorted(rows)[:3], 1)
        ],
    )


def test_flags_only_first_row_per_key(spark, points):
    points = list(dict.fromkeys(points))
    flagged_df = flag_first(
        make_points_df(spark, points), ["key"], ["place", "value"], "first", lanes=5
    )
    assert_rows(
        flagged_df,
        [
            (key, *row, row == min(rows))
            for key, rows in group_by_key(points).items()
            for row in rows
        ],
    )


def test_broadcast_if_small_respects_row_threshold(spark):
    def get_join_plan(max_rows):
        return query_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(9)


def test_join_groups_splits_skewed_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=6).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, thresholds):
        joined_df = join_groups(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert Counter(joined_df.toArrow()["count"].to_pylist()) == {
            54_000: 54_000,
            1: 6_000,
        }
        assert "skew=true" in query_plan(joined_df)


def test_tiled_join_matches_inner_join(spark, draw):
    left, right = (
        [(draw.choice(KEYS), draw.randrange(30)) for _ in range(size)]
        for size in (90, 40)
    )
    joined_df = join_in_tiles(
        make_df(spark, "k string, a int", left),
        make_df(spark, "k string, b int", right),
        ["k"],
        9,
    )
    assert_rows(
        joined_df,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key == right_key and key is not None
        ],
    )


@pytest.mark.parametrize("edges_per_task", [30, 1000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, draw, edges_per_task
):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(120)] + [
        ("hub", f"spoke{n}") for n in range(100)
    ]
    edges += [
        (f"n{draw.randrange(150)}", f"n{draw.randrange(150)}") for _ in range(90)
    ] + [("alone", "alone")]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    result_df = connected_components(
        make_df(spark, "a string, b string", edges), edges_per_task
    ).select("component", "node")
    components = {
        label: sorted(node for (node,) in nodes)
        for label, nodes in group_by_key(collect_rows(result_df)).items()
    }
    assert sorted(components.values()) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in components.items())


def test_nearest_sources_match_breadth_first_search(spark, draw):
    edges = {(f"chain{n:02}", f"chain{n + 1:02}") for n in range(70)} | {
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("z", "w"),
    }
    edges |= {
        tuple(f"n{node}" for node in draw.sample(range(60), 2)) for _ in range(90)
    }
    in_degree = Counter(dst for _, dst in edges)
    nodes = {node for edge in edges for node in edge}
    nearest = {node: (0, node) for node in nodes if not in_degree[node]}
    for _ in nodes:
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(candidate, nearest.get(dst, candidate))
    result_df = find_nearest_sources(
        make_df(spark, "tail string, head string", sorted(edges))
    )
    assert_rows(
        result_df,
        [(node, in_degree[node], *nearest.get(node, (None, None))) for node in nodes],
    )


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_itemset_counts_are_exact_when_one_basket_contains_all_items(
    spark, draw, min_baskets
):
    baskets = [
        sorted(draw.sample(range(14), draw.randint(1, 6))) for _ in range(30)
    ] + [list(range(40))]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(basket, size)
    )
    baskets_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    expected = [
        (list(items), count) for items, count in counts.items() if count >= min_baskets
    ]
    assert_rows(frequent_itemsets(baskets_df, 3, min_baskets), expected)
