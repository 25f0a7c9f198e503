"""Mix data sources using weights that change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training (0) to
the end (1), with linear interpolation between them. The total area under the schedule determines
how many tokens the source contributes, and the area up to a point determines how many are needed
by then. Inverting this cumulative demand gives each document its *position*: the point in training
at which it is read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.cluster import get_parallelism
from wattledger.functions.binding import let
from wattledger.llm.frames import ROW_COLUMN, store, unwrap_rows, wrap_rows
from wattledger.operators.ordering import number_rows

_SLICES_PER_TASK = 8


def assign_schedules_round_robin(
    documents_df: DataFrame,
    schedules: Sequence[Sequence[float]],
    source_column: str = "source",
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, sorted by code point with nulls last.

    The result has the columns `source` and `schedule`.
    """
    sources_df = documents_df.select(
        F.col(source_column).cast("string").alias("source")
    ).distinct()
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_index = ((F.col("position") - 1) % len(schedules)).cast("int")
    numbered_df = number_rows(sources_df, [], [F.asc_nulls_last("source")])
    return numbered_df.select(
        "source", schedule_array[schedule_index].alias("schedule")
    )


class Curriculum:
    """A mixture of documents weighted by source according to `schedules_df` (`source`, `schedule`).

    A token budget of `budget` times the total `size` is allocated to sources in proportion to their
    mean weights. Each source is capped at `max_epochs` times its own size, and any shortfall is
    redistributed to the others. Sources are read in a random order determined by `seed`. Documents
    are never split, so each source's contribution is within half a document of its target.

    Null is treated as a regular source, and a source without a schedule contributes nothing.
    Documents with a zero or null size are never read. Rows with null or duplicate ids are treated
    as separate documents. The result is independent of input order and partitioning.
    """

    def __init__(
        self,
        documents_df: DataFrame,
        schedules_df: DataFrame,
        size: Column,
        *,
        budget: float = 1.5,
        max_epochs: int = 2,
        seed: int = 0,
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> None:
        shuffled_df = _shuffle_into_slices(
            documents_df, size, seed, id_column, source_column
        )
        slices_df = store(
            shuffled_df.groupBy("source", "slice").agg(
                F.sum("size").alias("slice_size")
            )
        )
        sources_df = _with_token_targets(
            store(_integrate_schedules(slices_df, schedules_df)), budget, max_epochs
        )
        self._placed = _with_offsets(shuffled_df, slices_df, sources_df).withColumn(
            "positions", _epoch_positions(max_epochs)
        )

    def plan(self) -> DataFrame:
        """Return every document with its `size`, `source_size`, `target`, `taken` and `positions`.

        `taken` is the size times the number of positions. Rows are sorted by their first position,
        and documents that are never read come last.
        """
        plan_df = self._placed.withColumn("taken", F.col("size") * F.size("positions"))
        sorted_df = plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "draw")
        return unwrap_rows(
            sorted_df, "size", "source_size", "target", "taken", "positions"
        )

    def training_order(self) -> DataFrame:
        """Return each input row once per time it is read, globally sorted by position."""
        exploded_df = self._placed.select(
            ROW_COLUMN, "draw", F.explode("positions").alias("position")
        )
        return unwrap_rows(exploded_df.orderBy("position", "draw"))


def _source_key(source_column: str) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")
    )


def _shuffle_into_slices(
    documents_df: DataFrame, size: Column, seed: int, id_column: str, source_column: str
) -> DataFrame:
    """Add a pseudorandom sort key, `draw`, and bucket rows evenly into slices by its high bits."""
    slice_bits = (
        _SLICES_PER_TASK * get_parallelism(documents_df.sparkSession)
    ).bit_length()
    size = F.greatest(size.cast("long"), F.lit(0))
    return (
        wrap_rows(documents_df, source=_source_key(source_column), size=size)
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), F.col(ROW_COLUMN)[id_column], "size")
        )
        .withColumn("slice", F.shiftrightunsigned("draw", 64 - slice_bits))
    )


def _integrate_schedules(slices_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Compute each source's size, cumulative `areas` under its schedule, and mean `weight`."""
    clamped_weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    schedules_df = schedules_df.groupBy(_source_key("source").alias("source")).agg(
        F.max(clamped_weights).alias("schedule")
    )
    schedule = F.col("schedule")
    constant_schedule = F.array_repeat(F.zeroifnull(F.get(schedule, 0)), 2)

    def integrate_trapezoid(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum - (schedule[0] + weight) / 2

    return (
        slices_df.groupBy("source")
        .agg(F.sum("slice_size").alias("source_size"))
        .join(schedules_df, "source", "left")
        .withColumn(
            "schedule",
            F.when(F.size(schedule) > 1, schedule).otherwise(constant_schedule),
        )
        .withColumn("areas", F.transform(schedule, integrate_trapezoid))
        .withColumn("weight", F.element_at("areas", -1) / (F.size(schedule) - 1))
    )


def _with_token_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's token `target`, allocated by water-filling.

    The tokens per unit of weight increase until no additional source reaches its limit.
    """
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    token_rate = 0.0
    while True:
        is_capped = weight * token_rate > limit
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        (next_rate,) = sources_df.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= token_rate:
            return sources_df.withColumn("target", F.least(weight * token_rate, limit))
        token_rate = next_rate


def _with_offsets(
    shuffled_df: DataFrame, slices_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Add `offset`, the total size of the preceding documents in the same source.

    The running sum is computed per slice, so no window partition exceeds one slice of documents.
    """
    source_window = Window.partitionBy("source").orderBy("slice")
    slice_starts_df = slices_df.withColumn(
        "start", F.sum("slice_size").over(source_window) - F.col("slice_size")
    )
    slice_window = (
        Window.partitionBy("source", "slice")
        .orderBy("draw", F.xxhash64(F.col(ROW_COLUMN).cast("string")))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return shuffled_df.join(
        slice_starts_df.join(sources_df, "source"), ["source", "slice"]
    ).withColumn(
        "offset", F.col("start") + F.sum("size").over(slice_window) - F.col("size")
    )


def _epoch_positions(max_epochs: int) -> Column:
    """Return a document's position for each epoch where its midpoint is below the source target."""
    midpoint = F.col("offset") + F.col("size") / 2
    midpoints = F.array(
        *[midpoint + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    selected_midpoints = F.filter(
        midpoints, lambda tokens: (tokens < F.col("target")) & (F.col("size") > 0)
    )
    return F.transform(
        selected_midpoints,
        lambda tokens: _invert_cumulative_demand(tokens / F.col("target")),
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position at which the source's cumulative demand reaches `fraction` of its total.

    The schedule is piecewise linear, so this solves a quadratic within the matching interval.
    """
    areas = F.col("areas")
    schedule = F.col("schedule")
    target_area = fraction * F.element_at(areas, -1)
    num_intervals = F.size(areas) - 1

    def solve_position(interval: Column) -> Column:
        remaining_area = target_area - areas[interval]
        weight = schedule[interval]
        slope = schedule[interval + 1] - weight
        weight_at_target = F.sqrt(
            F.greatest(weight * weight + 2 * slope * remaining_area, F.lit(0.0))
        )
        return (
            interval
            + F.zeroifnull(F.try_divide(2 * remaining_area, weight + weight_at_target))
        ) / num_intervals

    num_points_reached = F.size(F.filter(areas, lambda area: area <= target_area))
    return let(F.least(num_points_reached, num_intervals) - 1, solve_position)
