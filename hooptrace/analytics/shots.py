"""Shot release detection and rebound distances by shot range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
)

from hooptrace.analytics.events import EVENT_KEY
from hooptrace.analytics.possession import MIN_TOUCH_FRAMES, held_frames
from hooptrace.court import BALL_ID, EventType
from hooptrace.functions.columns import floor_to
from hooptrace.functions.geometry import (
    POSITION,
    basket_distance,
    nearest_player,
    filter_opponents,
)
from hooptrace.operators.plays import filter_event_type
from hooptrace.operators.ranking import first_per_key
from hooptrace.operators.sieve import bloom_prefilter
from hooptrace.operators.statistics import exact_quantiles
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage


def join_shots_to_clip_frames(
    events: DataFrame, moments: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return one row per shot and clip frame, with ``player_id`` and ``extra_columns``."""
    shot_events = filter_event_type(events, EventType.MADE_SHOT, EventType.MISSED_SHOT)
    shots = stage(
        shot_events.select(
            *EVENT_KEY, *extra_columns, col("player1_id").alias("player_id")
        ).distinct()
    )
    frames = moments.select("game_id", col("event_id").alias("eventnum"), "frame_seq")
    return bloom_prefilter(frames, shots, EVENT_KEY).distinct().join(shots, EVENT_KEY)


def select_release_frames(clips: DataFrame, touch_ends: DataFrame) -> DataFrame:
    """Select the shooter's last touch end in each clip from :func:`join_shots_to_clip_frames`."""
    candidates = clips.join(touch_ends, ["game_id", "frame_seq", "player_id"])
    return first_per_key(candidates, EVENT_KEY, [desc("frame_seq")])


def _find_releases_all_players(clips: DataFrame, tracking: Tracking) -> DataFrame:
    """Find releases in :func:`join_shots_to_clip_frames` rows, using all positions around them."""
    touch_ends = (
        held_frames(tracking.around_frames(clips, MIN_TOUCH_FRAMES))
        .filter("closes_touch")
        .select("game_id", "frame_seq", "holder.*", "players")
    )
    return select_release_frames(clips, touch_ends)


def _find_releases_shooters_first(clips: DataFrame, tracking: Tracking) -> DataFrame:
    """Return the same rows as :func:`_find_releases_all_players`, loading fewer non-shooter rows.

    Adding other players can only remove frames from a shooter's touches, so candidate frames can
    be found from the shooter and ball alone. Each shot's last candidate is checked first, and the
    rest only for shots with no release in that frame.
    """
    lookup_keys = clips.withColumn(
        "player_id", explode(array("player_id", lit(BALL_ID)))
    )
    shooter_frames = held_frames(
        tracking.around_frames(lookup_keys, MIN_TOUCH_FRAMES, "player_id")
    )
    holder_keys = shooter_frames.select("game_id", "frame_seq", "holder.player_id")
    candidates = stage(clips.join(holder_keys, holder_keys.columns, "left_semi"))
    last_candidates = stage(first_per_key(candidates, EVENT_KEY, [desc("frame_seq")]))
    releases = stage(_find_releases_all_players(last_candidates, tracking))
    remaining_candidates = stage(candidates.join(releases, EVENT_KEY, "left_anti"))
    return releases.unionByName(
        _find_releases_all_players(remaining_candidates, tracking)
    )


def detect_shot_releases(
    events: DataFrame,
    moments: DataFrame,
    tracking: Tracking,
    shooters_first: bool = False,
) -> DataFrame:
    """Return the release frame of each tracked shot, with everyone on court in ``players``.

    The release is the end of the shooter's last touch that ends within the shot's clip. Possession
    is computed for those clips only. ``shooters_first`` returns the same rows with less shuffle
    but two extra scans of the positions, which suits jobs with limited disk space.
    """
    is_made = (col("eventmsgtype") == EventType.MADE_SHOT.value).alias("made")
    clips = stage(join_shots_to_clip_frames(events, moments, is_made))
    find_releases = (
        _find_releases_shooters_first if shooters_first else _find_releases_all_players
    )
    defender = nearest_player(filter_opponents("players", "team_id"), POSITION)
    return find_releases(clips, tracking).select(
        *EVENT_KEY,
        "made",
        "frame_seq",
        "player_id",
        "team_id",
        *POSITION,
        basket_distance().alias("basket_m"),
        defender["gap_m"].alias("defender_m"),
        "players",
    )


def compute_rebound_distance_by_shot_range(
    misses: DataFrame, shots: DataFrame, locations: DataFrame, bin_width_m: int = 2
) -> DataFrame:
    """Summarise rebound distance from the basket and offensive rebounds per shot distance bin.

    The inputs come from ``miss_rebound_pairs``, ``detect_shot_releases`` and
    ``locate_rebounds``.
    """
    shot_ranges = shots.select(
        *EVENT_KEY, floor(floor_to("basket_m", bin_width_m)).alias("range_from_m")
    )
    catches = locations.filter(col("basket_m").isNotNull()).select(
        "game_id",
        col("event_id").alias("rebound_eventnum"),
        col("player_id").alias("rebounder_id"),
        col("basket_m").alias("rebound_m"),
    )
    rebounded_misses = stage(
        misses.join(shot_ranges, EVENT_KEY)
        .join(catches, ["game_id", "rebound_eventnum", "rebounder_id"])
        .select("range_from_m", "kind", "rebound_m")
    )
    totals = rebounded_misses.groupBy("range_from_m").agg(
        count("*").alias("misses"),
        count_if(col("kind") == "offensive").alias("offensive"),
        avg("rebound_m").alias("mean_rebound_m"),
    )
    quantiles = {"median_rebound_m": 0.5, "p90_rebound_m": 0.9}
    return totals.join(
        exact_quantiles(rebounded_misses, ["range_from_m"], "rebound_m", quantiles),
        "range_from_m",
    )
