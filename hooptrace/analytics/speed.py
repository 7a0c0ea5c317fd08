"""Speed zone (slow, normal, fast) report and its underlying frame-level and run-level metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from hooptrace import court
from hooptrace.functions.columns import nulls_last, sum_where
from hooptrace.functions.units import round_metric
from hooptrace.functions.zones import zone_rank
from hooptrace.operators.ranking import Order, top_per_key
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracks import (
    transform_live_tracks,
    assign_zones,
    forward_moving_average,
    live_speeds,
)

SMOOTHING_WIDTH = 10

_TRACK_KEY = ("game_id", "quarter", "player_id")


def smoothed_speeds(
    rows: DataFrame,
    tracks: SequenceSpec,
    frames_per_second: float = court.FRAMES_PER_SECOND,
) -> DataFrame:
    """Compute ``speed`` and ``smoothed_speed``, keeping only rows after which the clock runs."""
    speeds = live_speeds(rows, tracks, frames_per_second)
    return forward_moving_average(
        speeds, tracks, "speed", SMOOTHING_WIDTH, "smoothed_speed"
    )


def _assign_frame_and_run_numbers(rows: DataFrame, tracks: SequenceSpec) -> DataFrame:
    """Assign each row a speed zone, plus a row number and run number within its track."""
    run_end_flag = col("run_end").cast("long")
    zoned = assign_zones(smoothed_speeds(rows, tracks), tracks)
    numbered = tracks.running_totals(zoned, row_no=lit(1), runs_ended=run_end_flag)
    return numbered.withColumn("run_no", col("runs_ended") - run_end_flag + 1)


def smoothed_speed_frames(moments: DataFrame) -> DataFrame:
    """Return the zone report's input rows with speeds, zone, step distance and end-of-run flag."""
    return transform_live_tracks(moments, _assign_frame_and_run_numbers).select(
        *_TRACK_KEY,
        "row_no",
        "frame_seq",
        "game_clock",
        "speed",
        "smoothed_speed",
        "speed_zone",
        "step_m",
        "run_end",
    )


def compute_zone_frames(
    moments: DataFrame, frames_per_second: float = court.FRAMES_PER_SECOND
) -> DataFrame:
    """Return unnumbered :func:`smoothed_speed_frames` rows for order-independent totals."""

    def add_speed_zones(rows: DataFrame, tracks: SequenceSpec) -> DataFrame:
        return assign_zones(smoothed_speeds(rows, tracks, frames_per_second), tracks)

    return transform_live_tracks(moments, add_speed_zones)


def _count_zone_runs(zone: str) -> Column:
    return count_if(col("run_end") & (col("speed_zone") == zone))


def compute_zone_totals(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate completed runs and distance in metres per group and zone, including empty zones.

    Equivalent to joining :func:`count_runs_by_zone` and :func:`compute_zone_distance`, but uses a
    single aggregation and scans the frames only once.
    """
    zone_aggs = [
        struct(
            lit(zone).alias("speed_zone"),
            _count_zone_runs(zone).alias("number_of_runs"),
            sum_where(col("speed_zone") == zone, "step_m").alias("total_distance"),
        )
        for zone in court.SPEED_ZONES
    ]
    return (
        frames.groupBy(*keys)
        .agg(array(*zone_aggs).alias("zones"))
        .select(*keys, inline("zones"))
    )


def build_speed_zone_report(
    moments: DataFrame, frames_per_second: float = court.FRAMES_PER_SECOND
) -> DataFrame:
    """Build the season report of run counts and distance in metres per player and speed zone.

    A run is counted on the transition to another zone, so each track's last run is not counted.
    """
    totals = compute_zone_totals(
        compute_zone_frames(moments, frames_per_second), ["player_id"]
    )
    return totals.withColumn("total_distance", round_metric("total_distance"))


def get_report_sort_order() -> Order:
    """Return the zone report's sort order: by player, then by zone (slow, normal, fast)."""
    return ["player_id", zone_rank()]


def count_runs_by_zone(frames: DataFrame) -> DataFrame:
    """Count completed runs per player, with one column per zone."""
    return frames.groupBy("player_id").agg(
        *(_count_zone_runs(zone).alias(zone) for zone in court.SPEED_ZONES)
    )


def unpivot_zone_runs(run_counts: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`count_runs_by_zone` to one row per player and zone."""
    return run_counts.unpivot(
        "player_id", list(court.SPEED_ZONES), "speed_zone", "number_of_runs"
    )


def compute_zone_distance(frames: DataFrame) -> DataFrame:
    """Sum distance in metres per player and observed zone. Steps count in their starting zone."""
    return frames.groupBy("player_id", "speed_zone").agg(
        F.sum("step_m").alias("total_distance")
    )


def join_zone_totals(runs: DataFrame, distances: DataFrame) -> DataFrame:
    """Left join run counts to distances on player and zone, filling missing distances with 0."""
    return runs.join(distances, ["player_id", "speed_zone"], "left").fillna(
        0.0, "total_distance"
    )


def speed_runs(moments: DataFrame) -> DataFrame:
    """Group consecutive same-zone rows into runs. ``counted`` is false for a track's last run."""
    return (
        transform_live_tracks(moments, _assign_frame_and_run_numbers)
        .groupBy(*_TRACK_KEY, "run_no", "speed_zone")
        .agg(
            min_by("frame_seq", "row_no").alias("first_frame"),
            max_by("frame_seq", "row_no").alias("last_frame"),
            count("*").alias("frames"),
            F.sum("step_m").alias("metres"),
            F.max("smoothed_speed").alias("top_speed"),
            F.max("run_end").alias("counted"),
        )
    )


def top_sprints(runs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each player's longest fast-zone runs, with frame ranges for video lookup."""
    sprints = runs.filter(col("speed_zone") == court.SPEED_ZONES[-1])
    sort_order = [desc("frames"), *nulls_last("game_id", "quarter", "run_no")]
    return top_per_key(sprints, ["player_id"], sort_order, top_n).select(
        "player_id",
        "place",
        "game_id",
        "quarter",
        "first_frame",
        "last_frame",
        (col("frames") / court.FRAMES_PER_SECOND).alias("seconds"),
        "metres",
        "top_speed",
    )


def compute_speed_zone_sensitivity(
    moments: DataFrame, widths: Sequence[int] = (1, 5, 10, 25)
) -> DataFrame:
    """Compute league-wide zone totals for each smoothing window size in ``widths``.

    Each width is a plan branch that reuses the same shuffle, so no task has to sort one copy of
    every row per width.
    """

    def union_zones_across_widths(rows: DataFrame, tracks: SequenceSpec) -> DataFrame:
        speeds = live_speeds(rows, tracks)

        def assign_zones_for_width(width: int) -> DataFrame:
            smoothed = forward_moving_average(
                speeds, tracks, "speed", width, "smoothed_speed"
            )
            return assign_zones(smoothed, tracks).withColumn("width", lit(width))

        return reduce(DataFrame.unionByName, map(assign_zones_for_width, widths))

    totals = (
        transform_live_tracks(moments, union_zones_across_widths)
        .groupBy("width", "speed_zone")
        .agg(
            count("*").alias("kept_rows"),
            count_distinct("player_id").alias("players"),
            count_if("run_end").alias("number_of_runs"),
            F.sum("step_m").alias("total_distance"),
        )
    )
    width_zone_grid = (
        moments.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(widths))).alias("width"))
        .withColumn("speed_zone", explode(lit(list(court.SPEED_ZONES))))
    )
    return width_zone_grid.join(totals, ["width", "speed_zone"], "left").fillna(0)
