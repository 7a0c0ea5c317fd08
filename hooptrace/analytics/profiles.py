"""Player profiles combining the season's distance, speed zone and rebound reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    rank,
    try_divide,
    when,
)

from hooptrace import court
from hooptrace.analytics.distance import (
    PLAYER_GAME_KEY,
    compute_season_average,
    with_distance_rates,
)
from hooptrace.analytics.speed import smoothed_speeds, compute_zone_totals
from hooptrace.functions.columns import sum_columns
from hooptrace.functions.units import round_metric
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracks import transform_live_tracks, assign_zones, live_steps
from hooptrace.storage import stage


def build_tracking_reports(
    moments: DataFrame, minutes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the distance and speed zone reports with one scan and one shuffle of the tracking data.

    The two aggregations are branches of one query plan, so Spark can reuse the shuffle exchange.
    """

    def compute_totals(df: DataFrame, track_spec: SequenceSpec) -> DataFrame:
        game_totals = (
            live_steps(df, track_spec)
            .groupBy(PLAYER_GAME_KEY)
            .agg(F.sum("step_m").alias("metres"))
        )
        zone_totals = compute_zone_totals(
            assign_zones(smoothed_speeds(df, track_spec), track_spec), ["player_id"]
        )
        return game_totals.unionByName(zone_totals, allowMissingColumns=True)

    # A player's skewed and non-skewed tracks are aggregated separately, so merge the partial totals.
    sums = [
        F.sum(name).alias(name)
        for name in ("metres", "number_of_runs", "total_distance")
    ]
    partial_totals = transform_live_tracks(moments, compute_totals)
    totals = stage(partial_totals.groupBy(*PLAYER_GAME_KEY, "speed_zone").agg(*sums))
    zone = col("speed_zone")
    zone_report = totals.filter(zone.isNotNull()).select(
        "player_id",
        zone,
        "number_of_runs",
        round_metric("total_distance").alias("total_distance"),
    )
    return (
        compute_season_average(
            with_distance_rates(totals.filter(zone.isNull()), minutes)
        ),
        zone_report,
    )


def join_reports(
    distance: DataFrame, zones: DataFrame, rebounds: DataFrame
) -> DataFrame:
    """Full outer join the reports into one row per player, with nulls where a report lacks them."""
    zone_columns = [
        F.max(when(col("speed_zone") == zone, col(metric))).alias(f"{zone}_{suffix}")
        for metric, suffix in (("number_of_runs", "runs"), ("total_distance", "m"))
        for zone in court.SPEED_ZONES
    ]
    wide_zones = zones.groupBy("player_id").agg(*zone_columns)
    return distance.join(wide_zones, "player_id", "full").join(
        rebounds, "player_id", "full"
    )


def build_player_season_profiles(reports: DataFrame, players: DataFrame) -> DataFrame:
    """Add player names to the output of :func:`join_reports` and rank players within each role."""

    def rank_by(metric: str) -> Column:
        role_window = Window.partitionBy("listed_role").orderBy(desc_nulls_last(metric))
        return when(col(metric).isNotNull(), rank().over(role_window))

    all_zones_m = sum_columns(col(f"{zone}_m") for zone in court.SPEED_ZONES)
    rebound_columns = ("nb_offensive_rebounds", "nb_defensive_rebounds")
    return (
        reports.join(players, "player_id", "left")
        .select(
            "player_id",
            "player_name",
            "listed_role",
            "distance",
            try_divide(col("fast_m"), all_zones_m).alias("fast_share"),
            sum_columns(coalesce(name, lit(0)) for name in rebound_columns).alias(
                "total_rebounds"
            ),
            "dist_farthest_rebound",
        )
        .withColumns(
            {
                "distance_rank": rank_by("distance"),
                "rebound_rank": rank_by("total_rebounds"),
            }
        )
    )
