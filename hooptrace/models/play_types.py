"""Discover recurring set plays by clustering attacks.

An attack's feature vector holds the mean ball and attacker positions in each phase of its clip.
Attacks are rotated to face the same basket, and attacker coordinates are sorted along each axis,
so the vector is invariant to player identity and direction of play. A set play is a tight cluster
of attacks that recurs across several games. The number of clusters is not specified in advance,
and outliers are left unassigned.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    flatten,
    floor,
    get,
    lit,
    reverse,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from hooptrace import court
from hooptrace.analytics.similarity import PLAY_KEY
from hooptrace.court import EventType
from hooptrace.functions.columns import array_sum
from hooptrace.functions.geometry import POSITION, filter_team_players
from hooptrace.operators.forest import approximate_neighbours
from hooptrace.operators.graphs import components_by_joins
from hooptrace.operators.plays import filter_event_type
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

_PHASES = 4
_POSITIONS_PER_PHASE = 1 + court.TEAM_SIZE
_VECTOR_SIZE = _PHASES * _POSITIONS_PER_PHASE * len(POSITION)
_NEIGHBOURS_PER_ATTACK = 8


def attack_shapes(events: DataFrame, tracking: Tracking) -> DataFrame:
    """Return each attack that ends in a shot or turnover, with its feature vector as ``point``.

    Uses every frame with the ball and at least one attacker, regardless of missing or substituted
    players. ``point`` is null for attacks with less than one second of such frames.
    """
    end_event_types = (EventType.MADE_SHOT, EventType.MISSED_SHOT, EventType.TURNOVER)
    attacks = stage(
        filter_event_type(events, *end_event_types).select(
            "game_id",
            col("eventnum").alias("event_id"),
            col("player1_team_id").alias("team_id"),
            (col("eventmsgtype") == EventType.MADE_SHOT.value).alias("scored"),
        )
    )
    frames = stage(
        tracking.frames()
        .withColumnRenamed("ball_event_id", "event_id")
        .join(attacks, PLAY_KEY)
        .withColumn("attackers", filter_team_players("players", "team_id"))
        .filter(size("attackers") > 0)
        .select(
            *PLAY_KEY,
            "frame_seq",
            *(f"ball_{axis}" for axis in POSITION),
            *(sort_array(col("attackers")[axis]).alias(axis) for axis in POSITION),
        )
    )

    def average_coords(axis: str) -> Column:
        """Average the ball coordinate and five evenly spaced quantiles of attacker coordinates."""
        quantiles = [(rank + 0.5) / court.TEAM_SIZE for rank in range(court.TEAM_SIZE)]
        quantile_means = [
            avg(get(axis, (size(axis) * q).cast("int"))) for q in quantiles
        ]
        return array(array(avg(f"ball_{axis}")), array(quantile_means)).alias(axis)

    needs_flip = element_at("phases", -1)["x_m"][0][0] > court.CENTRE_M[0]

    def normalise_direction(coords: Column, centre: float) -> Column:
        def flip(sorted_coords: Column) -> Column:
            return reverse(transform(sorted_coords, lambda value: 2 * centre - value))

        return flatten(when(needs_flip, transform(coords, flip)).otherwise(coords))

    def vectorise_phase(phase: Column) -> Column:
        return concat(
            *map(
                normalise_direction, (phase[axis] for axis in POSITION), court.CENTRE_M
            )
        )

    vectors = (
        SequenceSpec.numbered_by(frames, PLAY_KEY, "frame_seq")
        .ranked(frames)
        .filter(col("group_size") >= court.FRAMES_PER_SECOND)
        .withColumn("phase", floor((col("row_no") - 1) * _PHASES / col("group_size")))
        .groupBy(*PLAY_KEY, "phase")
        .agg(*map(average_coords, POSITION))
        .groupBy(PLAY_KEY)
        .agg(sort_array(collect_list(struct("phase", *POSITION))).alias("phases"))
        .select(*PLAY_KEY, flatten(transform("phases", vectorise_phase)).alias("point"))
    )
    return attacks.join(vectors, PLAY_KEY, "left")


def classify_attacks(
    attacks: DataFrame, tolerance_m: float = 1.0, min_plays: int = 5, min_games: int = 3
) -> DataFrame:
    """Add ``play_type`` and ``deviation_m``, both null for attacks that are not set plays.

    Attacks within an RMS distance of ``tolerance_m`` are linked into connected components. Members
    within the same tolerance of their component's centroid form a play type if they meet
    ``min_plays`` and ``min_games``. Play types are league-wide so that teams can be compared, and
    are named after the game and event ids of the component's first attack.
    """
    attacks = stage(attacks.withColumn("item", struct(*PLAY_KEY)))
    vectors = attacks.filter(col("point").isNotNull()).select("item", "point")
    scale = math.sqrt(_PHASES * _POSITIONS_PER_PHASE)
    edges = approximate_neighbours(
        vectors, _NEIGHBOURS_PER_ATTACK, within=tolerance_m * scale
    )
    components = components_by_joins(
        edges.select("item", "neighbour").toDF("source", "target")
    )
    members = stage(vectors.join(components.withColumnRenamed("node", "item"), "item"))

    centroid = array([avg(col("point")[i]) for i in range(_VECTOR_SIZE)])
    squared_diffs = zip_with("point", "centre", lambda x, mean: (x - mean) * (x - mean))
    inliers = stage(
        members.join(
            members.groupBy("component").agg(centroid.alias("centre")), "component"
        )
        .select(
            "item",
            "component",
            (sqrt(array_sum(squared_diffs)) / scale).alias("deviation_m"),
        )
        .filter(col("deviation_m") <= tolerance_m)
    )
    is_recurring = (count("*") >= min_plays) & (
        count_distinct("item.game_id") >= min_games
    )
    play_types = (
        inliers.groupBy("component").agg(is_recurring.alias("recurs")).filter("recurs")
    )
    label = concat_ws("-", *(col("component")[key] for key in PLAY_KEY))
    assignments = inliers.join(play_types, "component").select(
        "item", label.alias("play_type"), "deviation_m"
    )
    return attacks.join(assignments, "item", "left").drop("item")


def team_playbooks(attacks: DataFrame) -> DataFrame:
    """Return the frequency, scoring rate and most typical clip for each team and play type.

    A team's row with a null ``play_type`` counts its unassigned attacks, including ``untracked``
    ones. ``share`` is the fraction of the team's tracked attacks, and ``lift`` is the ratio of that
    share to the league-wide share.
    """
    tracked_plays = col("plays") - col("untracked")

    def sum_tracked_by(*keys: str) -> Column:
        return F.sum(tracked_plays).over(Window.partitionBy(*keys))

    last_phase_offset = _VECTOR_SIZE - _POSITIONS_PER_PHASE * len(POSITION)
    ball_indices = {
        "start_x_m": 0,
        "start_y_m": _POSITIONS_PER_PHASE,
        "end_x_m": last_phase_offset,
        "end_y_m": last_phase_offset + _POSITIONS_PER_PHASE,
    }
    typical_play = F.min(
        when(col("play_type").isNotNull(), struct("deviation_m", *PLAY_KEY))
    )
    playbooks = attacks.groupBy("team_id", "play_type").agg(
        count("*").alias("plays"),
        count_if(col("point").isNull()).alias("untracked"),
        count_distinct("game_id").alias("n_games"),
        avg(col("scored").cast("double")).alias("scoring_rate"),
        avg("deviation_m").alias("deviation_m"),
        *(
            avg(col("point")[i]).alias(f"ball_{name}")
            for name, i in ball_indices.items()
        ),
        *(typical_play[key].alias(f"typical_{key}") for key in PLAY_KEY),
    )
    playbooks = stage(playbooks)
    (league_total,) = playbooks.agg(coalesce(F.sum(tracked_plays), lit(0))).first()
    return playbooks.withColumn(
        "share", try_divide(tracked_plays, sum_tracked_by("team_id"))
    ).withColumn(
        "lift", try_divide(col("share") * league_total, sum_tracked_by("play_type"))
    )
