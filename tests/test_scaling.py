"""Tests that the skew-resistant operators match brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from muster.scaling import graphs, joins
from muster.scaling.graphs import propagate_max_origins, connected_components
from muster.scaling.sequences import as_of_join, merge_intervals, collapse_into_runs
from muster.scaling.sorting import deduplicate_and_sort
from tests.support.executions import executed_steps
from tests.support.exports import after_export, create_df
from tests.support.results import assert_rows_equal

# Each example contains many keys, so a few Spark jobs cover many sequences.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
seconds = st.integers(0, 200)


def lists_per_key(element_strategy):
    return st.lists(st.lists(element_strategy, max_size=14), min_size=12, max_size=12)


@few_examples
@given(histories=lists_per_key(st.tuples(seconds, st.sampled_from([None, 1, 1]))))
@example(
    histories=[[(0, 1), (1, None), (2, 1), (70, 1), (71, None), (72, 1), (130, None)]]
)
def test_collapse_into_runs_across_time_bucket_boundaries(spark, histories):
    rows, expected = [], []
    for key, history in enumerate(histories):
        changes = sorted(
            (after_export(seconds=t), seq, value)
            for seq, (t, value) in enumerate(history)
        )
        rows += [(key, *change) for change in changes * 2]
        runs = [list(run) for _, run in groupby(changes, key=lambda change: change[2])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            start, seq, value = run[0]
            expected.append(
                (key, value, seq, start, next_run and next_run[0][0], len(run))
            )

    changes = create_df(
        spark, "key int, changed_at timestamp_ntz, seq bigint, value int", rows
    )
    assert_rows_equal(collapse_into_runs(changes, ["key"], ["value"]), expected)


@few_examples
@given(
    probes=lists_per_key(seconds),
    events=lists_per_key(st.tuples(seconds, st.integers(0, 3))),
)
def test_as_of_join_across_time_bucket_boundaries(spark, probes, events):
    probe_rows = [
        (key, after_export(seconds=t))
        for key, times in enumerate(probes)
        for t in times
    ]
    event_rows = [
        (key, after_export(seconds=t), n)
        for key, history in enumerate(events)
        for t, n in history
    ]
    expected = [
        (
            key,
            ts,
            max(
                (e[1:] for e in event_rows if e[0] == key and e[1] <= ts), default=None
            ),
        )
        for key, ts in probe_rows
    ]
    joined_df = as_of_join(
        create_df(spark, "key int, asked_at timestamp_ntz", probe_rows),
        create_df(spark, "key int, seen_at timestamp_ntz, n int", event_rows),
        "key",
        "asked_at",
        "seen_at",
    )
    assert_rows_equal(joined_df, expected)


@few_examples
@given(
    intervals=lists_per_key(st.tuples(seconds, st.integers(0, 40))),
    gap=st.sampled_from([0, 5]),
)
def test_merges_intervals_within_max_gap(spark, intervals, gap):
    rows = []
    expected = []
    max_gap = timedelta(seconds=gap)
    for key, key_intervals in enumerate(intervals):
        for offset, duration in sorted(key_intervals):
            start = after_export(seconds=offset)
            end = after_export(seconds=offset + duration)
            rows.append((key, start, end, 1))
            if (
                expected
                and expected[-1][0] == key
                and start - expected[-1][2] <= max_gap
            ):
                _, prev_start, prev_end, n = expected.pop()
                expected.append((key, prev_start, max(prev_end, end), n + 1))
            else:
                expected.append(rows[-1])

    intervals_df = create_df(
        spark, "key int, a timestamp_ntz, b timestamp_ntz, n int", rows
    )
    assert_rows_equal(
        merge_intervals(intervals_df, ["key"], "a", "b", "n", max_gap), expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    randrange = random.Random(0).randrange
    edges = [(n, n + 1) for n in range(500)] + [(-1, -n) for n in range(2, 6_000)]
    edges += [(randrange(1_000, 2_000), randrange(1_000, 2_000)) for _ in range(450)]
    components = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        large, small = sorted(
            (components.get(a, {a}), components.get(b, {b})), key=len, reverse=True
        )
        large |= small
        components.update(dict.fromkeys([a, b, *small], large))

    labels_df = connected_components(
        create_df(spark, "node bigint, neighbour bigint", edges)
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    expected = [
        sorted(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    ]
    assert sorted(nodes for _, nodes in actual) == sorted(expected)


@pytest.mark.parametrize("n_shortcuts", [1, graphs.MAX_SHORTCUTS])
def test_propagate_max_origins_on_random_cyclic_graph(spark, monkeypatch, n_shortcuts):
    monkeypatch.setattr(graphs, "MAX_SHORTCUTS", n_shortcuts)
    randrange = random.Random(1).randrange
    edges = [(randrange(150), randrange(5, 150)) for _ in range(220)]
    expected = {}
    for origin in range(5):
        frontier, hops, visited = {origin}, 0, set()
        while frontier:
            expected.update({node: (node, origin, hops) for node in frontier})
            visited |= frontier
            frontier, hops = {b for a, b in edges if a in frontier} - visited, hops + 1

    origins_df = create_df(spark, "node int, origin int", [(n, n) for n in range(5)])
    result_df = propagate_max_origins(
        create_df(spark, "source int, target int", edges), origins_df
    )
    assert_rows_equal(result_df, expected.values())


def test_propagate_max_origins_avoids_join_explosion_at_hub(spark):
    sources = range(1, 1_001)
    targets = range(1_001, 2_001)
    edges = [*((node, 0) for node in sources), *((0, node) for node in targets)]
    origins_df = create_df(
        spark, "node int, origin int", [(node, node) for node in sources]
    )
    with executed_steps(spark) as steps:
        result_df = propagate_max_origins(
            create_df(spark, "source int, target int", edges), origins_df
        )

    assert max(step.n_rows for step in steps) < len(sources) * len(targets) / 10
    assert_rows_equal(
        result_df.where("hops > 1"), [(node, 1_000, 2) for node in targets]
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame whose rows are split evenly between key 7, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(18_000).select(key.alias("key"), "id")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_find_hot_keys_detects_frequent_and_null_keys(skewed, configure, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.shuffle.partitions", "200")
    hashes = skewed.where("id in (0, 2)").select(F.xxhash64("key")).collect()
    assert sorted(joins.find_hot_keys(skewed, ["key"])) == sorted(
        row[0] for row in hashes
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    right_df = create_df(
        spark, "key bigint, n int", [(7, 1), (7, 2), (4, 3), (None, 4)]
    )
    joined_df = joins.skew_join(skewed, right_df, ["key"], how)
    assert_rows_equal(joined_df, skewed.join(right_df, ["key"], how).collect())


def has_join_hint(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_skew_join_does_not_broadcast_hot_key_matches_above_row_limit(spark, skewed):
    def make_right_df(n_rows):
        return spark.range(n_rows).select(F.lit(7).cast("long").alias("key"))

    assert has_join_hint(
        joins.skew_join(skewed, make_right_df(joins.MAX_BROADCAST_ROWS), ["key"])
    )
    assert not has_join_hint(
        joins.skew_join(skewed, make_right_df(joins.MAX_BROADCAST_ROWS + 1), ["key"])
    )


def test_only_small_dataframes_are_broadcast(spark):
    assert has_join_hint(joins.broadcast_if_small(spark.range(1_000)))
    assert not has_join_hint(
        joins.broadcast_if_small(spark.range(10**9).where("id < 5"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, skewed, configure, monkeypatch, how
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    right_df = create_df(spark, "key bigint, n int", [(7, 1), (7, 2), (7, 3), (4, 4)])
    joined_df = joins.skew_join(skewed, right_df, ["key"], how)

    assert_rows_equal(joined_df, skewed.join(right_df, ["key"], how).collect())
    rows_per_partition = Counter(
        partition
        for key, partition in joined_df.select("key", F.spark_partition_id()).collect()
        if key == 7
    )
    assert max(rows_per_partition.values(), default=0) <= rows_per_partition.total() / 3


def test_few_but_wide_rows_are_not_broadcast(spark):
    assert not joins.is_broadcastable(
        spark.range(40).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    )


@pytest.mark.parametrize("n_copies", [0, 2, joins.MIN_HOT_ROWS])
def test_sort_removes_duplicates_and_preaggregates_hot_keys(spark, n_copies):
    rows = [(name, n, None) for name in ("b", "", None, "a") for n in (2, None)] * min(
        n_copies, 2
    )
    rows += [
        ("a", 1, True),
        ("a", 1, None),
        ("a", 1, False),
        (None, None, None),
    ] * n_copies
    result_df = deduplicate_and_sort(
        create_df(spark, "name string, n int, flag boolean", rows), ["n", "name"]
    )

    assert_rows_equal(result_df, set(rows))
    sort_keys = [
        [(key is not None, key) for key in (row.n, row.name)]
        for row in result_df.collect()
    ]
    assert sort_keys == sorted(sort_keys)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    _, repartition_input = plan.split("RepartitionByExpression")
    assert ("Aggregate" in repartition_input) == (n_copies == joins.MIN_HOT_ROWS)
