"""Rebound counts and court locations per player.

The play-by-play log identifies the rebounder but not the location. The catch is inferred from the
event's clip as the shot-clock reset at which the rebounder is closest to the ball.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from hooptrace.court import EventType
from hooptrace.functions.columns import sum_columns, null_as_false, nulls_last
from hooptrace.functions.geometry import (
    POSITION,
    basket_distance,
    distance,
    find_player,
    rotate_180,
    in_far_half,
    filter_opponents,
    position_of,
)
from hooptrace.functions.text import coalesce_descriptions, parse_rebound_counters
from hooptrace.functions.units import round_metric
from hooptrace.operators import plays
from hooptrace.operators.density import density_clusters
from hooptrace.operators.plays import PLAY_TRACK
from hooptrace.operators.sieve import bloom_prefilter
from hooptrace.operators.tracking import BALL, Tracking
from hooptrace.storage import stage


def filter_rebound_events(events: DataFrame) -> DataFrame:
    """Return all versions of rebound events that have a description."""
    return plays.filter_described_events(
        plays.filter_event_type(events, EventType.REBOUND)
    )


def extract_rebounder_and_ball_rows(
    moments: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rebounder rows and the ball rows from each rebound's clip.

    This is the only scan of the tracking data, and it keeps a few percent of the rows. Positions
    are shuffled and staged in the source's single-precision feet, at half the size of metres.
    """
    timed_moments = plays.filter_shot_clock_present(moments).select(*plays.CLIP_COLUMNS)
    clips = stage(
        plays.join_actor_and_ball(timed_moments, filter_rebound_events(events))
    )
    return plays.play_rows(clips.filter("is_actor")), plays.select_ball(
        plays.play_rows(clips)
    )


def build_rebound_clips(
    moments: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`extract_rebounder_and_ball_rows` with rebounders' reset candidates flagged."""
    rebounders, ball = extract_rebounder_and_ball_rows(moments, events)
    return plays.flag_reset_candidates(rebounders, ball), ball


def compute_candidate_distances(moments: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the distances to the ball and basket for each distinct candidate catch location.

    A rebound's non-candidate rows collapse into a single row with null measurements.
    """
    rebounders, ball = build_rebound_clips(moments, events)
    location_columns = ["game_clock", "x_m", "y_m"]
    candidates = stage(
        plays.mask_non_candidates(rebounders, ["frame_seq", *location_columns])
        .groupBy(*PLAY_TRACK, "is_candidate", *location_columns)
        .agg(F.min("frame_seq").alias("frame_seq"))
    )
    ball = plays.prefilter_by_ticks(ball, candidates)
    distances = plays.join_ball_position(candidates, ball).withColumn(
        "basket_m", basket_distance()
    )
    return plays.mask_non_candidates(distances, ["basket_m"])


def locate_rebounds(moments: DataFrame, events: DataFrame) -> DataFrame:
    """Return each tracked rebound's catch location, or nulls if it has no shot-clock reset."""
    tiebreakers = [desc("basket_m"), *nulls_last("frame_seq", "x_m", "y_m")]
    return plays.closest_approach(
        compute_candidate_distances(moments, events), tiebreakers
    ).select(*PLAY_TRACK, "frame_seq", "x_m", "y_m", "ball_m", "basket_m")


def compute_game_rebound_totals(locations: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each player's rebound counts and farthest rebound distance per game.

    Counts are the maximum running counters parsed from tracked rebounds' descriptions, so an
    untracked rebound is still counted as long as a later one was tracked.
    """
    offensive, defensive = parse_rebound_counters("description")
    counters = (
        plays.as_play_tracks(filter_rebound_events(events))
        .groupBy(*PLAY_TRACK)
        .agg(F.max(offensive).alias("offensive"), F.max(defensive).alias("defensive"))
    )
    return (
        locations.join(counters, list(PLAY_TRACK))
        .groupBy("game_id", "player_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("offensive", "defensive", "basket_m")
            )
        )
    )


def compute_season_rebound_totals(game_totals: DataFrame) -> DataFrame:
    """Sum each player's game totals and take their farthest rebound distance."""
    return game_totals.groupBy("player_id").agg(
        F.sum("offensive").alias("nb_offensive_rebounds"),
        F.sum("defensive").alias("nb_defensive_rebounds"),
        F.max("basket_m").cast("float").alias("dist_farthest_rebound"),
    )


def build_rebound_report(moments: DataFrame, events: DataFrame) -> DataFrame:
    """Build the season report of each player's rebound totals and farthest rebound distance."""
    totals = compute_season_rebound_totals(
        compute_game_rebound_totals(locate_rebounds(moments, events), events)
    )
    return totals.withColumn(
        "dist_farthest_rebound", round_metric("dist_farthest_rebound")
    )


def find_farthest_rebound_location(locations: DataFrame) -> DataFrame:
    """Return the location and play of each player's farthest rebound, using the earliest on ties."""
    is_located = col("basket_m").isNotNull()
    output_columns = ("game_id", "event_id", "x_m", "y_m", "basket_m")
    return (
        locations.groupBy("player_id")
        .agg(
            count_if(is_located).alias("located"),
            count_if(~is_located).alias("unlocated"),
            F.min(when(is_located, struct(-col("basket_m"), *output_columns))).alias(
                "farthest"
            ),
        )
        .select(
            "player_id",
            "located",
            "unlocated",
            *(f"farthest.{name}" for name in output_columns),
        )
    )


def audit_unlocated_rebounds(moments: DataFrame, events: DataFrame) -> DataFrame:
    """Count each game's logged rebounds by outcome: located, or the reason they could not be."""
    rebound_events = plays.filter_event_type(events, EventType.REBOUND)
    clips = stage(
        plays.join_actor_and_ball(moments.select(*plays.CLIP_COLUMNS), rebound_events)
    )
    tracked_rebounds = stage(
        clips.groupBy(*PLAY_TRACK).agg(count("shot_clock").alias("timed_rows"))
    )
    # Only tracked rebounds can be located, so prefilter to avoid joining the full event log again.
    actor_key = ["game_id", "eventnum", "player1_id"]
    prefiltered_events = stage(
        bloom_prefilter(
            rebound_events,
            tracked_rebounds.select(*PLAY_TRACK).toDF(*actor_key),
            actor_key,
        )
    )
    location_flags = locate_rebounds(clips, prefiltered_events).select(
        *PLAY_TRACK, col("basket_m").isNotNull().alias("is_located")
    )
    outcome = (
        when(~col("has_text"), "no_text")
        .when(col("timed_rows").isNull(), "no_actor_rows")
        .when(col("timed_rows") == 0, "no_shot_clock")
        .when(col("is_located").isNull(), "no_ball")
        .when(~col("is_located"), "no_candidate")
        .otherwise("located")
    )
    game_total = F.sum("n_rebounds").over(Window.partitionBy("game_id"))
    return (
        plays.as_play_tracks(rebound_events)
        .groupBy(*PLAY_TRACK, coalesce_descriptions().isNotNull().alias("has_text"))
        .count()
        .join(tracked_rebounds, list(PLAY_TRACK), "left")
        .join(location_flags, list(PLAY_TRACK), "left")
        .groupBy("game_id", outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_rebounds"))
        .withColumn("share", col("n_rebounds") / game_total)
    )


def rebound_shortfall(report: DataFrame, box_score: DataFrame) -> DataFrame:
    """Compare each player's rebound count in the corrected event log with the rebound report.

    The report omits rebounds after a player's last tracked one in a game, and it includes event
    versions that were later corrected, so ``shortfall`` can be positive or negative.
    """

    def sum_counts(*columns: str) -> Column:
        return sum_columns(coalesce(col(name).cast("long"), lit(0)) for name in columns)

    logged = box_score.groupBy("player_id").agg(
        F.sum(sum_counts("offensive", "defensive")).alias("logged")
    )
    reported = report.select(
        "player_id",
        sum_counts("nb_offensive_rebounds", "nb_defensive_rebounds").alias("reported"),
    )
    return (
        logged.join(reported, "player_id", "full")
        .fillna(0, ["logged", "reported"])
        .withColumn("shortfall", col("logged") - col("reported"))
        .withColumn("coverage", try_divide("reported", "logged"))
    )


def rebound_chances(
    locations: DataFrame, tracking: Tracking, reach_m: float = 1.5
) -> DataFrame:
    """Count how often each player is within reach of a rebound, and how often they win it.

    A rebound is contested if an opponent of the rebounder is within ``reach_m`` of the ball.
    """
    catches = stage(
        locations.filter(col("basket_m").isNotNull()).select(
            "game_id", "frame_seq", col("player_id").alias("rebounder_id")
        )
    )
    contenders = F.filter(
        "players",
        lambda player: (player["player_id"] == col("rebounder_id"))
        | null_as_false(distance(position_of(player), BALL) <= reach_m),
    )
    is_rebounder = col("player_id") == col("rebounder_id")
    return (
        catches.join(tracking.at_frames(catches).frames(), ["game_id", "frame_seq"])
        .withColumn("rebounder", find_player("players", "rebounder_id"))
        .filter(col("rebounder").isNotNull() & col("ball_x_m").isNotNull())
        .select(
            "rebounder_id",
            (size(filter_opponents(contenders, "rebounder.team_id")) > 0).alias(
                "contested"
            ),
            explode(contenders["player_id"]).alias("player_id"),
        )
        .groupBy("player_id")
        .agg(
            count("*").alias("chances"),
            count_if(is_rebounder).alias("won"),
            count_if(is_rebounder & col("contested")).alias("contested_won"),
        )
        .withColumn("win_rate", col("won") / col("chances"))
    )


def cluster_rebound_locations(
    locations: DataFrame, radius_m: float = 1.5, min_neighbours: int = 2
) -> DataFrame:
    """Cluster each player's rebound locations by density.

    Locations are normalised to one half of the court. Noise points have a null ``zone_no``.
    """
    points = locations.dropna(subset=["x_m", "y_m"]).select(
        "player_id",
        struct("game_id", "event_id").alias("item"),
        array(*rotate_180(POSITION, in_far_half(POSITION))).alias("point"),
    )
    return density_clusters(points, ["player_id"], radius_m, min_neighbours).select(
        "item.game_id",
        "item.event_id",
        "player_id",
        col("point")[0].alias("folded_x_m"),
        col("point")[1].alias("folded_y_m"),
        "is_core",
        col("cluster_no").alias("zone_no"),
    )
