"""Five-player lineup analytics: team spacing and lineup stints."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hooptrace import court
from hooptrace.analytics.possession import build_possession_frames, aggregate_touches
from hooptrace.analytics.workload import live_move_length
from hooptrace.functions.columns import sum_columns, null_as_false
from hooptrace.functions.geometry import (
    POSITION,
    distance,
    convex_hull_area,
    position_of,
    filter_team_players,
)
from hooptrace.operators.blocks import BLOCK, frame_window, explode_spans
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage


def compute_team_spacing(tracking: Tracking) -> DataFrame:
    """Compute spacing per game, team and phase (offence, defence or loose ball).

    Area is the five players' convex hull area. Spread is their mean distance from the centroid.
    """

    def build_formation(team_id: Column) -> Column:
        team_players = filter_team_players("players", team_id)
        player_positions = transform(
            team_players,
            lambda player: struct(*(player[axis].alias(axis) for axis in POSITION)),
        )
        return struct(
            team_id.alias("team_id"), sort_array(player_positions).alias("spots")
        )

    teams = transform(array_distinct("players.team_id"), build_formation)
    formations = F.filter(teams, lambda team: size(team["spots"]) == court.TEAM_SIZE)
    positions = [
        position_of(get("formation.spots", index)) for index in range(court.TEAM_SIZE)
    ]
    centroid = tuple(sum_columns(axis) / court.TEAM_SIZE for axis in zip(*positions))
    spread = (
        sum_columns(distance(position, centroid) for position in positions)
        / court.TEAM_SIZE
    )
    frame_metrics = stage(
        build_possession_frames(tracking)
        .filter("is_own")
        .select("*", posexplode_outer(formations).alias("index", "formation"))
        .select(
            *BLOCK,
            "frame_seq",
            "holder",
            "opens_touch",
            "carry_m",
            (~null_as_false(col("index") > 0)).alias("opens_frame"),
            "formation.team_id",
            convex_hull_area(positions).alias("area"),
            spread.alias("spread"),
        )
    )
    touches = aggregate_touches(
        frame_metrics.filter(col("opens_frame") & col("holder").isNotNull())
    )
    attacking_teams = explode_spans(touches).select(
        "game_id", "frame_seq", col("team_id").alias("attacking_team_id")
    )
    phase = (
        when(col("attacking_team_id").isNull(), "loose")
        .when(col("attacking_team_id") == col("team_id"), "offence")
        .otherwise("defence")
    )
    return (
        frame_metrics.filter(col("team_id").isNotNull())
        .join(attacking_teams, ["game_id", "frame_seq"], "left")
        .groupBy("game_id", "team_id", phase.alias("phase"))
        .agg(
            count("*").alias("frames"),
            avg("area").alias("mean_area_m2"),
            F.max("area").alias("max_area_m2"),
            avg("spread").alias("mean_spread_m"),
        )
    )


def lineup_stints(tracking: Tracking) -> DataFrame:
    """Compute the stints of each five-player lineup and the total metres covered in each stint.

    Only a lineup change ends a stint. Frames without exactly five players on the team are skipped.
    """

    def is_same_lineup(window: WindowSpec) -> Column:
        return lag("lineup").over(window) == col("lineup")

    team_window = frame_window("team_id")
    lineups = (
        tracking.of_players()
        .tracks(after=1)
        .withColumn("move_m", live_move_length())
        .filter("is_own")
        .groupBy("frame_seq", "team_id", *BLOCK)
        .agg(
            sort_array(collect_list("player_id")).alias("lineup"),
            F.sum("move_m").alias("metres"),
        )
        .filter(size("lineup") == court.TEAM_SIZE)
    )
    partial_stints = stage(
        lineups.withColumn("changes", ~null_as_false(is_same_lineup(team_window)))
        .withColumn("part_no", count_if("changes").over(team_window))
        .groupBy("team_id", *BLOCK, "part_no", "lineup")
        .agg(
            F.min("frame_seq").alias("first_frame"),
            F.max("frame_seq").alias("last_frame"),
            count("*").alias("frames"),
            F.sum("metres").alias("metres"),
        )
    )
    return (
        SequenceSpec.numbered_by(partial_stints, ["game_id", "team_id"], "first_frame")
        .number_runs(partial_stints, is_same_lineup, "stint_no")
        .groupBy(
            "game_id",
            "team_id",
            col("stint_no").cast("int").alias("stint_no"),
            array_join(col("lineup").cast("array<string>"), "-").alias("lineup"),
        )
        .agg(
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            F.sum("frames").alias("frames"),
            coalesce(F.sum("metres"), lit(0.0)).alias("metres"),
        )
    )
