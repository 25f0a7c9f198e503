"""Scalability tests: query plan shape and correctness under large-cluster settings."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    make_fact_row,
    timestamp_at_hour,
    rows,
    staged,
    state,
)
from wattledger import cluster
from wattledger.operators import (
    dashboard,
    joins,
    ordering,
    run_health,
    weather,
)
from wattledger.plans.catalog import get_named_queries
from wattledger.sources import tables
from wattledger.sources.snapshot import Snapshot
from wattledger.streaming.monitors import recompute_affected_totals


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_repartitions_only_scans_with_too_few_splits(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=1).write.parquet(str(tmp_path / "one"))
    spark.range(1000, numPartitions=cores).write.parquet(str(tmp_path / "many"))
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert (
        cluster.repartition_small_scan(single_file_df, "id")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == cores
    )
    assert cluster.repartition_small_scan(multi_file_df, "id") is multi_file_df


def test_dashboard_daily_balances_skewed_grid_in_two_shuffles(
    make, as_if_large, capsys
):
    facts = make.facts(*(make_fact_row(n, 0, 1) for n in range(4000)))
    daily_df = dashboard.dashboard_daily(
        facts, make.states(*map(state, range(4000))), make.weather()
    )
    shuffles = re.findall(r"\) Exchange\nInput.*", get_query_plan(daily_df, capsys))
    assert sum("energy_met_mu" in shuffle for shuffle in shuffles) == 2
    assert (
        max(rows(daily_df.groupBy(F.spark_partition_id()).count(), "count"))[0]
        < 4000 / 4
    )


def test_streaming_totals_shuffle_only_partial_sums_for_skewed_grid(
    make, as_if_large, capsys
):
    facts = make.facts(
        *(make_fact_row(n, offset, 1) for n in range(2000) for offset in (0, 1))
    )
    updates = make.facts(make_fact_row(7, 0))
    roster = make.roster(*map(state, range(2000)))
    totals = recompute_affected_totals(facts, updates, roster)
    shuffles = re.findall(r"\) Exchange\nInput.*", get_query_plan(totals, capsys))
    assert shuffles and not any(
        re.search(r"\benergy_met_mu", shuffle) for shuffle in shuffles
    )
    assert rows(totals) == [("G", day(0), 2000, 2000)]


def test_skewed_group_is_numbered_and_ranked_across_range_partitions(
    spark, as_if_large
):
    skewed_df = spark.range(3000).selectExpr(
        "id",
        "if(id % 10 = 0, id % 70, -1) AS key",
        "if(id % 3 = 0, 0, id * 37 % 101) AS value",
    )
    partitions = ordering.assign_range_partitions(
        skewed_df, ["key"], ["value", "id"]
    ).groupBy("key", ordering.RANGE_PARTITION_COLUMN)
    assert max(size for (size,) in rows(partitions.count(), "count")) < 3000 / 4
    expected_df = skewed_df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY key ORDER BY value, id) AS position",
        "count(*) OVER (PARTITION BY key) AS group_size",
        "rank() OVER (PARTITION BY key ORDER BY value DESC) AS rank",
    )
    numbered_df = ordering.number_rows(skewed_df, ["key"], ["value", "id"])
    ranked_df = ordering.rank_rows(numbered_df, ["key"], "value", descending=True)
    assert rows(ranked_df, *expected_df.columns) == rows(expected_df)


def test_zero_streak_continues_across_range_partitions(make, as_if_large):
    rng = random.Random(1)
    row_counts = [
        5 if n in (30, 330, 331) else rng.choice([0, None]) for n in range(400)
    ]
    common_fields = {
        "feed": "F",
        "run_at": timestamp_at_hour(0),
        "target_date": day(0),
        "download_status": "skipped",
    }
    runs = make.runs(
        *(
            common_fields | {"run_id": n, "rows_loaded": r}
            for n, r in enumerate(row_counts)
        )
    )
    streaks = accumulate(
        row_counts, lambda streak, r: 0 if r else streak + (r == 0), initial=0
    )
    expected = list(enumerate(list(streaks)[1:]))
    assert rows(run_health.zero_load_monitor(runs), "run_id", "zero_streak") == expected


def test_broadcasts_only_tables_within_threshold(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "10kb")

    def get_join_plan(width: int) -> str:
        lookup_df = (
            spark.range(10**6)
            .filter("id < 100")
            .withColumn("text", F.repeat(F.lit("x"), width))
        )
        return get_query_plan(
            spark.range(10**7).join(joins.broadcast_if_small(lookup_df), "id"), capsys
        )

    assert "Broadcast" in get_join_plan(width=10)
    assert "Broadcast" not in get_join_plan(width=1000)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_balances_skewed_keys_without_dropping_rows(
    spark, as_if_large, capsys, how
):
    facts = spark.range(9000).selectExpr(
        "id",
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE 4 END AS key",
    )
    lookup_df = spark.range(0, 9000, 4).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup(facts, lookup_df, "key", how)
    expected = rows(facts.join(lookup_df, "key", how))
    assert rows(joined_df) == expected
    partition_sizes = rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < len(expected) / 7
    assert "hashpartitioning" not in get_query_plan(joined_df, capsys)


def make_underestimated_df(spark):
    """Build a DataFrame far larger than Spark estimates, with only keys below 5 duplicated."""
    numbers = spark.range(1).selectExpr("explode(sequence(id, 20004)) AS number")
    return numbers.selectExpr("number % 20000 AS key")


def test_lookup_broadcasts_counts_instead_of_exploded_rows(spark, capsys):
    exploded_df = make_underestimated_df(spark)
    duplicate_counts = exploded_df.groupBy("key").count().filter("count > 1")
    joined_df = joins.lookup(exploded_df, duplicate_counts, "key", frequency="count")
    assert re.findall(r"Build\w+", get_query_plan(joined_df, capsys)) == ["BuildRight"]
    assert rows(joined_df) == sorted([(key, 2) for key in range(5)] * 2)


def make_readings(spark, count: int, value: int):
    """Build `count` daily readings, covering up to 91 days (three months) per state."""
    report_date = "date_add(DATE '2024-01-01', int(id % 91)) AS report_date"
    return spark.range(count).selectExpr(
        report_date, "id DIV 91 AS state_id", f"{value} AS value"
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in cluster.new_scratch_path(spark)


def test_large_lookup_avoids_sort_and_scales_partitions_with_size(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "_TABLE_BYTES_PER_TASK", 1600, raising=False)
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup(
        spark.range(3000).selectExpr("id % 1000 AS key"), lookup_df, "key"
    )
    assert "Sort" not in get_query_plan(joined_df, capsys)
    assert joined_df.select(F.spark_partition_id()).distinct().count() == 20
    assert rows(joined_df) == sorted([(key, -key) for key in range(1000)] * 3)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def make_monthly_readings(spark, months: int, states: int, value: int):
    """Build a single-partition DataFrame with one row per state and month."""
    report_date = f"add_months(DATE '2015-01-01', int(id % {months})) AS report_date"
    numbers = spark.range(months * states, numPartitions=1)
    return numbers.selectExpr(
        report_date, f"id DIV {months} AS state_id", f"{value} AS value"
    )


def max_months_per_task(df) -> int:
    task_months = df.select(
        F.spark_partition_id().alias("task"), "period_month"
    ).distinct()
    return max(rows(task_months.groupBy("task").count(), "count"))[0]


def test_weather_gap_detection_sorts_date_ranges_instead_of_days(make, monkeypatch):
    missing_days = {0, 5, *range(100, 300), 700, 701, 999}
    weather_rows = [
        {"state_id": 1, "report_date": day(n)}
        for n in range(-70, 1070)
        if n not in missing_days
    ]
    weather_df = make.weather(*weather_rows, *weather_rows[::7])
    states = make.states(state(1), state(2))
    cities = make.cities(*({"city": f"C{n}", "state_name": f"S{n}"} for n in (1, 2)))
    facts = make.facts(make_fact_row(1, 0), make_fact_row(1, 999))
    window_row_counts = []
    original_with_column = type(weather_df).withColumn

    def with_column_spy(df, name, column):
        if " OVER " in str(column):
            window_row_counts.append(df.count())
        return original_with_column(df, name, column)

    monkeypatch.setattr(type(weather_df), "withColumn", with_column_spy)
    requests = weather.missing_weather_requests(cities, states, weather_df, facts)
    gaps = [
        (1, 0, 0),
        (1, 5, 5),
        (1, 100, 299),
        (1, 700, 701),
        (1, 999, 999),
        (2, 0, 999),
    ]
    expected = [
        (f"C{n}", day(start), day(end), end - start + 1) for n, start, end in gaps
    ]
    assert rows(requests, "city", "start_date", "end_date", "day_count") == expected
    assert max(window_row_counts) < len(weather_rows) / 20


def test_corrections_across_many_months_stay_below_concurrent_writer_limit(
    spark, make, monkeypatch
):
    day_offsets = range(0, -31 * 50, -31)
    months_per_task = []
    original_merge = tables.KeyedTable.merge
    facts = make.facts(
        *(make_fact_row(n, offset, 1) for n in (1, 2) for offset in day_offsets)
    ).coalesce(1)
    corrections = [
        staged(100 + n, "S1", offset, 2) | {"staged_at": timestamp_at_hour(0)}
        for n, offset in enumerate(day_offsets)
    ]
    readers = {
        "dim_state": lambda: make.states(state(1), state(2)),
        "fact_state_daily": lambda: facts,
        "staged_rows": lambda: make.staged(*corrections, staged(9, "S1", 0, 3)),
    }

    def merge_spy(table, *args):
        merged_df = original_merge(table, *args)
        if "fact_state_daily" in table.path:
            months_per_task.append(max_months_per_task(merged_df))
        return merged_df

    monkeypatch.setattr(tables.KeyedTable, "merge", merge_spy)
    result_df = get_named_queries()["stream_apply_corrections"](
        spark, Snapshot(spark, "", readers)
    )
    assert rows(result_df.groupBy("state_id", "energy_met_mu").count()) == [
        (1, 2, 50),
        (2, 1, 50),
    ]
    assert max(months_per_task) < int(
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    )
