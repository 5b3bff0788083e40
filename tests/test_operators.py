"""Tests comparing the generic operators with brute-force results on skewed and unskewed keys."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import ts, create_df, session_settings
from tests.compare import assert_same_rows
from turnout.functions.geo import EARTH_RADIUS_MILES
from turnout.operators.components import connected_components
from turnout.operators.history import Measure, HistorySpan, with_history
from turnout.operators.joins import lookup_join, with_group_aggregates
from turnout.operators.linked import with_linked_history
from turnout.operators.nearest import find_nearest_site
from turnout.operators.periods import active_periods, merge_periods, build_period_index
from turnout.operators.sequences import (
    repeat_rows,
    top_n_per_group,
    with_count_rank,
    with_preceding_aggregate,
    with_exclusive_cumsum,
)
from turnout.operators.skew import SkewedKey

fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
keys = st.sampled_from([1, 1, 1, 2, 3, None])
days_near_leap_day = st.builds(
    lambda year, offset: date(year, 3, 1) + timedelta(offset),
    st.integers(2015, 2017),
    st.integers(-3, 1),
)
half_day_timestamps = st.integers(0, 24).map(
    lambda n: ts("2015-03-01") + timedelta(hours=12 * n)
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_hot_keys_include_null(spark):
    df = create_df(spark, "k int", [(1,)] * 30 + [(None,)] * 20 + [(2,)] * 10 + [(3,)])
    assert SkewedKey(df, "k", heavy_rows=10).heavy_values == [1, None]


def test_hot_keys_include_those_of_another_table(spark):
    df = create_df(spark, "k int", [(1,)] * 3 + [(2,), (3,)])
    other_key = SkewedKey(
        create_df(spark, "j int", [(1,), (1,), (2,), (2,), (3,)]), "j", heavy_rows=1
    )
    assert SkewedKey(df, "k", heavy_rows=2, also=other_key).heavy_values == [1, 2]


def test_hot_keys_are_detected_at_default_threshold(spark):
    df = spark.range(300_000).select(F.expr("if(id % 3 = 0, -1, id)").alias("k"))
    assert SkewedKey(df, "k").heavy_values == [-1]


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, how):
    facts_df = spark.range(300, numPartitions=5).withColumn(
        "k",
        F.expr(
            "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN NULL ELSE id % 40 END"
        ),
    )
    lookup_df = create_df(
        spark, "k bigint, v int", [(1, 10), (1, 11), (3, 30), (None, 0), (99, 99)]
    )
    expected = facts_df.join(lookup_df, "k", how).collect()
    assert_same_rows(lookup_join(facts_df, lookup_df, "k", how).collect(), expected)


@pytest.mark.usefixtures("cluster_plans")
def test_lookup_join_spreads_identical_rows_across_partitions(spark):
    facts_df = spark.range(8000, numPartitions=8).select(F.lit(1).alias("k"))
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            max_partition_fraction(
                lookup_join(facts_df, create_df(spark, "k int, v int", [(1, 0)]), "k")
            )
            <= 0.5
        )


def test_lookup_join_rejects_joins_that_would_duplicate_unmatched_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_with_group_aggregates(spark):
    df = create_df(
        spark, "k int, v int", [(1, 1), (1, 2), (1, 3), (2, 5), (None, 1), (None, 1)]
    )
    result_df = with_group_aggregates(
        df, SkewedKey(df, "k", heavy_rows=1), {"total": F.sum("v")}
    )
    assert {(row.k, row.total) for row in result_df.collect()} == {
        (1, 6),
        (2, 5),
        (None, 2),
    }


@fast_settings
@given(
    st.lists(
        st.tuples(keys, days_near_leap_day, st.integers(0, 2)), min_size=25, max_size=50
    )
)
def test_history_matches_brute_force(spark, rows_with_duplicates):
    distinct_rows = set(rows_with_duplicates)

    def year_before(day):
        return day.replace(year=day.year - 1, day=min(day.day, 28))

    def reference_history(key, day, value):
        key_rows = [(other_day, v) for k, other_day, v in distinct_rows if k == key]
        spans = (
            [v for d, v in key_rows if d < day],
            [v for d, v in key_rows if d <= year_before(day)],
            [v for d, v in key_rows if d == day],
            [v for d, v in key_rows if d > day],
            [v for d, v in key_rows if d < day and v == value],
        )
        return key, day, value, *(sum(values) if values else None for values in spans)

    df = create_df(spark, "k int, day date, v int", rows_with_duplicates)
    measures = {span.name: Measure(F.sum, "v", span) for span in HistorySpan}
    measures["alike"] = Measure(F.sum, "v", per=("v",))
    result_df = with_history(df, SkewedKey(df, "k", heavy_rows=9), "day", measures)
    assert_same_rows(
        result_df.collect(), [reference_history(*row) for row in distinct_rows]
    )


def test_history_spreads_hot_key_across_partitions(spark):
    df = spark.range(8000).selectExpr(
        "id", "1 AS k", "date_from_unix_date(int(id % 400)) AS day"
    )
    key = SkewedKey(df, "k", heavy_rows=100)
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            max_partition_fraction(
                with_history(df, key, "day", {"n": Measure(F.max, "day")})
            )
            < 0.3
        )


def test_linked_history_with_high_fan_out_owner(spark):
    rng = random.Random(3)
    days = [date(2015, 3, n) for n in range(1, 9)]
    links = {(reader, 0) for reader in range(40)}
    links |= {(rng.randrange(50), rng.randrange(1, 20)) for _ in range(60)}
    series = [
        (owner, day, rng.randrange(9)) for owner in range(15) for day in days[::2]
    ]
    rows = [(rng.choice([0, rng.randrange(55)]), rng.choice(days)) for _ in range(200)]

    def reference_history(reader, day):
        values = [v for owner, d, v in series if (reader, owner) in links and d < day]
        return reader, day, sum(values) if values else None

    df = create_df(spark, "reader int, day date", rows)
    result_df = with_linked_history(
        df,
        SkewedKey(df, "reader", heavy_rows=20),
        "day",
        links=create_df(spark, "reader int, owner int", sorted(links)),
        series=create_df(spark, "owner int, day date, v int", series),
        totals={"v": F.sum},
    )
    assert_same_rows(
        result_df.collect(), [reference_history(*row) for row in set(rows)]
    )


@pytest.mark.parametrize(("combine", "brute_force"), [(F.sum, sum), (F.max, max)])
def test_preceding_aggregate_carries_across_partitions(spark, combine, brute_force):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 1, 1, None, None, n]), n, rng.randint(0, n)) for n in range(300)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < position]
        expected.append(
            (key, position, value, brute_force(preceding) if preceding else None)
        )

    df = create_df(spark, "k int, position int, v int", rows)
    key = SkewedKey(df, "k", heavy_rows=20)
    result_df = with_preceding_aggregate(
        df, key, ["position"], "before", combine, F.col("v")
    )
    assert_same_rows(result_df.collect(), expected)


def test_identical_rows_are_numbered_across_partitions(spark):
    df = spark.range(4000, numPartitions=8).select(
        F.lit(1).alias("k"), F.lit(0).alias("at")
    )
    key = SkewedKey(df, "k", heavy_rows=100)
    numbered_df = with_preceding_aggregate(
        df, key, ["at"], "n", F.sum, F.lit(1)
    ).fillna(0)
    assert sorted(row.n for row in numbered_df.collect()) == list(range(4000))
    assert max_partition_fraction(numbered_df) <= 0.5


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).withColumn("k", F.col("id") % 2), ["k"], [F.desc("id")], 2
    )
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert_same_rows(top_df.collect(), [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_equal_counts_share_a_rank(spark):
    counts_df = create_df(
        spark, "name string, n bigint", [("a", 5), ("b", 5), (None, 2), ("d", 9)]
    )
    expected = [("d", 9, 1), ("a", 5, 2), ("b", 5, 2), (None, 2, 4)]
    assert_same_rows(with_count_rank(counts_df, "n").collect(), expected)


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("n_rows", [0, 5, 200])
def test_exclusive_cumsum_is_global(spark, n_rows):
    cumsum_df = with_exclusive_cumsum(
        spark.range(n_rows), [F.desc("id")], "larger", F.col("id")
    )
    assert dict(cumsum_df.collect()) == {
        n: sum(range(n + 1, n_rows)) for n in range(n_rows)
    }


def test_repeat_rows(spark):
    repeat_counts = [0, 1, 10_000, 25_001]
    repeated_df = repeat_rows(
        create_df(spark, "n bigint", [(n,) for n in repeat_counts]), F.col("n")
    )
    assert dict(repeated_df.groupBy("n").count().collect()) == {
        n: n for n in repeat_counts if n
    }


@fast_settings
@given(
    st.lists(
        st.tuples(
            keys, st.none() | half_day_timestamps, st.none() | half_day_timestamps
        ),
        min_size=20,
    )
)
def test_period_index_keeps_latest_active_period(spark, periods):
    days = [ts("2015-03-03") + timedelta(n) for n in range(8)]
    expected = {}
    for key, start, end in periods:
        for day in days:
            if key and start and start <= day and (end is None or day < end):
                expected[key, day.date()] = max(
                    start, expected.get((key, day.date()), start)
                )

    first_day = days[0].date()
    last_day = days[-1].date()
    periods_df = create_df(
        spark, "k int, starts timestamp_ntz, ends timestamp_ntz", periods
    )
    latest_df = (
        build_period_index(periods_df, "k", "starts", "ends", (first_day, last_day))
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .select("k", "day", F.array_max(active_periods("day").starts).alias("newest"))
    )
    assert {
        (k, day): start for k, day, start in latest_df.dropna().collect()
    } == expected


def test_period_index_size_is_bounded(spark):
    periods_df = spark.range(50_000).selectExpr(
        "1 AS k",
        "timestamp_ntz '2015-03-01' + make_interval(0, 0, 0, 0, 0, 0, id * 17) AS starts",
        "starts + INTERVAL 30 DAYS AS ends",
    )
    index_df = build_period_index(
        periods_df, "k", "starts", "ends", (date(2015, 1, 1), date(2015, 12, 31))
    )
    assert len(index_df.first().periods) == 11


@fast_settings
@given(
    st.lists(
        st.tuples(keys, half_day_timestamps, st.sampled_from([1, 1, 2, 3, None])),
        min_size=20,
    )
)
def test_merge_periods_matches_sweep_line(spark, samples):
    periods = [
        (k, start, n and start + timedelta(hours=12 * n)) for k, start, n in samples
    ]
    expected_by_key = {}
    for key, start, end in sorted(periods, key=lambda period: period[1]):
        intervals = expected_by_key.setdefault(key, [])
        if intervals and (intervals[-1][2] is None or start <= intervals[-1][2]):
            intervals[-1][2] = intervals[-1][2] and end and max(intervals[-1][2], end)
        else:
            intervals.append([key, start, end, intervals[-1][2] if intervals else None])

    periods_df = create_df(
        spark, "k int, starts timestamp_ntz, ends timestamp_ntz", periods
    )
    merged_df = merge_periods(
        periods_df, SkewedKey(periods_df, "k", heavy_rows=8), "starts", "ends"
    )
    assert_same_rows(
        merged_df.collect(),
        [interval for intervals in expected_by_key.values() for interval in intervals],
    )


def test_nearest_site_matches_brute_force(spark):
    rng = random.Random(7)

    def sample_points(lat, lng, stddev, n):
        return [
            (min(90.0, rng.gauss(lat, stddev)), rng.gauss(lng, stddev))
            for _ in range(n)
        ]

    def distance_miles(origin, destination):
        (lat1, lng1), (lat2, lng2) = (
            map(math.radians, coords) for coords in (origin, destination)
        )
        sin_half_dlat = math.sin((lat2 - lat1) / 2)
        sin_half_dlng = math.sin((lng2 - lng1) / 2)
        half_chord = math.sqrt(
            sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlng**2
        )
        return 2 * EARTH_RADIUS_MILES * math.asin(half_chord)

    regions = [
        (42.0, -71.0, 0.01),
        (42.0, -71.0, 2.0),
        (0.0, 180.0, 1.0),
        (89.0, 0.0, 1.0),
    ]
    sites = list(
        enumerate(coords for region in regions for coords in sample_points(*region, 15))
    )
    sites.append((-1, sites[0][1]))
    points = [coords for region in regions for coords in sample_points(*region, 60)]
    points += [sites[0][1], (-42.0, 109.0), (-90.0, 0.0), (0.0, -179.99)]
    expected = [
        (*point, *min((distance_miles(point, coords), i) for i, coords in sites))
        for point in points
    ]

    invalid_points = [(None, 1.0), (float("nan"), 1.0)]
    site_rows = [(i, *coords) for i, coords in sites + list(enumerate(invalid_points))]
    result_df = find_nearest_site(
        create_df(spark, "lat double, lng double", points + invalid_points),
        create_df(spark, "site int, lat double, lng double", site_rows),
        "site",
    )
    assert_same_rows(result_df.collect(), expected)


def test_nearest_site_can_be_antipodal(spark):
    points_df = create_df(spark, "lat double, lng double", [(-42.0, 109.0)])
    sites_df = create_df(spark, "site int, lat double, lng double", [(1, 42.0, -71.0)])
    assert find_nearest_site(
        points_df, sites_df, "site"
    ).first().miles == pytest.approx(12436.937, abs=1e-2)


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    shuffled = random.Random(11).sample(range(1000, 1200), 200)
    components = [list(range(200)), shuffled, [2001, 2002, 2000, 2001]]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])]
    edges += [(3500, leaf) for leaf in range(3000, 3100)] + [
        (5, 5),
        (None, 5),
        (4000, 4000),
    ]
    components.append([3500, *range(3000, 3100)])
    expected = {
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        create_df(spark, "a bigint, b bigint", []), "a", "b"
    ).isEmpty()
