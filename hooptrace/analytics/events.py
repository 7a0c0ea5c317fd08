"""Play-by-play events: deduplication, rebound analysis and alignment with tracking data."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lead,
    least,
    rint,
    struct,
    when,
)

from hooptrace.court import EventType
from hooptrace.functions.columns import null_as_false, nulls_last
from hooptrace.functions.text import (
    clock_to_seconds,
    coalesce_descriptions,
    parse_rebound_counters,
)
from hooptrace.operators.graphs import connected_components
from hooptrace.operators.plays import filter_event_type
from hooptrace.operators.ranking import first_per_key
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.sieve import bloom_prefilter
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

EVENT_KEY = ["game_id", "eventnum"]

_CONTENT_COLUMNS = (
    "eventmsgtype",
    "quarter",
    "pctimestring",
    "homedescription",
    "visitordescription",
    "player1_id",
    "player1_team_id",
)

# Event types that end the rebound opportunity after a missed shot.
_BALL_EVENTS = (
    EventType.MADE_SHOT,
    EventType.MISSED_SHOT,
    EventType.FREE_THROW,
    EventType.REBOUND,
    EventType.TURNOVER,
    EventType.QUARTER_END,
)


def get_latest_events(event_log: DataFrame) -> DataFrame:
    """Return the latest version of each event, breaking ``received_at`` ties by content columns."""
    return first_per_key(
        event_log, EVENT_KEY, [desc("received_at"), *nulls_last(*_CONTENT_COLUMNS)]
    )


def prefilter_event_versions(
    event_log: DataFrame, *event_types: EventType
) -> DataFrame:
    """Keep all versions of events ever logged as ``event_types``, plus Bloom filter false positives.

    This lets :func:`get_latest_events` find all events of those types without shuffling the rest.
    """
    return bloom_prefilter(
        event_log, filter_event_type(event_log, *event_types), EVENT_KEY
    )


def get_latest_events_with_version_counts(event_log: DataFrame) -> DataFrame:
    """Return :func:`get_latest_events` with each event's count of distinct ``versions``."""
    distinct_versions = event_log.select(
        *EVENT_KEY, *_CONTENT_COLUMNS, "received_at"
    ).distinct()
    version_counts = distinct_versions.groupBy(EVENT_KEY).agg(
        count("*").alias("versions")
    )
    return get_latest_events(distinct_versions).join(version_counts, EVENT_KEY)


def parse_event_clocks(event_log: DataFrame) -> DataFrame:
    """Return each row's raw game clock string and its value in seconds."""
    return event_log.select(
        *EVENT_KEY,
        "pctimestring",
        clock_to_seconds("pctimestring").alias("clock_seconds"),
    )


def extract_player_rebounds(events: DataFrame) -> DataFrame:
    """Return player rebounds with the running totals parsed from their descriptions."""
    offensive, defensive = parse_rebound_counters(coalesce_descriptions())
    return (
        filter_event_type(events, EventType.REBOUND)
        .filter(col("player1_id") > 0)
        .select(
            *EVENT_KEY,
            col("player1_id").alias("player_id"),
            offensive.alias("off_total"),
            defensive.alias("def_total"),
        )
    )


def rebound_box_score(events: DataFrame) -> DataFrame:
    """Return the rebound event count and maximum parsed running totals per game and player."""
    return (
        extract_player_rebounds(events)
        .groupBy("game_id", "player_id")
        .agg(
            count("*").alias("rebound_events"),
            F.max("off_total").alias("offensive"),
            F.max("def_total").alias("defensive"),
        )
    )


def rebound_counters(events: DataFrame) -> DataFrame:
    """Classify rebounds as offensive or defensive by which of the player's running totals increased.

    An increase above one indicates missing events. Unchanged or decreasing totals are inconsistent.
    """
    rebounds = extract_player_rebounds(events).withColumn(
        "is_parsed", col("off_total").isNotNull() & col("def_total").isNotNull()
    )

    def compute_deltas(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{side}_rise": col(f"{side}_total").cast("long")
            - lag(f"{side}_total", 1, 0).over(window)
            for side in ("off", "def")
        }

    total_delta = col("off_rise") + col("def_rise")
    kind = (
        when(~col("is_parsed"), "unparsed")
        .when((least("off_rise", "def_rise") < 0) | (total_delta == 0), "inconsistent")
        .when(total_delta > 1, "skipped")
        .when(col("off_rise") == 1, "offensive")
        .otherwise("defensive")
    )
    missing_count = when(kind == "skipped", total_delta - 1).otherwise(0)
    sequence_spec = SequenceSpec.numbered_by(
        rebounds, ["game_id", "player_id", "is_parsed"], "eventnum"
    )
    return sequence_spec.nearby(rebounds, compute_deltas, before=1).select(
        *EVENT_KEY,
        "player_id",
        "off_total",
        "def_total",
        kind.alias("kind"),
        missing_count.alias("missing_rebounds"),
    )


def miss_rebound_pairs(events: DataFrame) -> DataFrame:
    """Match missed shots to rebounds and flag offensive rebounds that led directly to a basket."""
    event_struct = struct(
        "eventnum",
        col("eventmsgtype").alias("type"),
        col("player1_id").alias("player_id"),
        col("player1_team_id").alias("team_id"),
    )
    ball_events = filter_event_type(events, *_BALL_EVENTS).select(
        *EVENT_KEY, event_struct.alias("line")
    )

    def get_next_events(window: WindowSpec) -> dict[str, Column]:
        first, second = (lead("line", offset).over(window) for offset in (1, 2))
        return {
            "rebound": when(first["type"] == EventType.REBOUND.value, first),
            "basket": when(second["type"] == EventType.MADE_SHOT.value, second),
        }

    is_same_team = col("line.team_id") == col("rebound.team_id")
    kind = (
        when(col("rebound").isNull(), "none")
        .when(is_same_team, "offensive")
        .when(~is_same_team, "defensive")
        .otherwise("unknown")
    )
    is_converted = null_as_false(
        is_same_team & (col("basket.team_id") == col("line.team_id"))
    )
    return (
        SequenceSpec.numbered_by(ball_events, ["game_id"], "eventnum")
        .nearby(ball_events, get_next_events, after=2)
        .filter(col("line.type") == EventType.MISSED_SHOT.value)
        .select(
            *EVENT_KEY,
            col("rebound.eventnum").alias("rebound_eventnum"),
            col("rebound.player_id").alias("rebounder_id"),
            kind.alias("kind"),
            is_converted.alias("converted"),
        )
    )


def event_frame_alignment(events: DataFrame, tracking: Tracking) -> DataFrame:
    """Match each event to the nearest ball frame by game clock, within a one-second tolerance.

    The play-by-play clock has one-second resolution, so the nearest frame is selected once per
    second. Events can then use a plain equi-join, regardless of how long the clock was stopped.
    """
    join_keys = ["game_id", "quarter", "clock_seconds"]
    clock = col("game_clock").cast("double")
    clock_diff = F.abs(clock - col("clock_seconds"))
    candidates = (
        tracking.of_ball()
        .positions()
        .withColumn(
            "clock_seconds", explode(array(*(rint(clock) + n for n in (-1, 0, 1))))
        )
        .filter(clock_diff <= 1)
    )
    nearest_frames = first_per_key(candidates, join_keys, [clock_diff, "frame_seq"])
    return (
        events.select(
            *EVENT_KEY,
            "quarter",
            clock_to_seconds("pctimestring").alias("clock_seconds"),
        )
        .join(nearest_frames, join_keys, "left")
        .select(
            *EVENT_KEY,
            "clock_seconds",
            "frame_seq",
            "game_clock",
            "x_m",
            "y_m",
            col("event_id").alias("clip_event_id"),
        )
    )


def get_clip_frames(moments: DataFrame) -> DataFrame:
    """Return the distinct frames in each event's clip."""
    return moments.select("game_id", "event_id", "frame_seq").dropna().distinct()


def group_overlapping_events(moments: DataFrame) -> DataFrame:
    """Group events whose clips share frames, directly or transitively, using connected components.

    Linking each frame's events to its lowest event id connects them without generating all pairs.
    """
    clips = stage(get_clip_frames(moments))
    min_event_per_frame = clips.groupBy("game_id", "frame_seq").agg(
        F.min("event_id").alias("target")
    )
    edges = stage(
        clips.join(min_event_per_frame, ["game_id", "frame_seq"])
        .groupBy("game_id", col("event_id").alias("source"), "target")
        .agg(
            count("*").alias("frames"),
            F.min("frame_seq").alias("first_frame"),
            F.max("frame_seq").alias("last_frame"),
        )
    )
    components = connected_components(edges, ["game_id"]).withColumnRenamed(
        "node", "source"
    )
    members = stage(
        edges.join(components, ["game_id", "source"], "left").withColumn(
            "group_event_id", coalesce("component", "source")
        )
    )
    aggregations = {
        "group_events": count_distinct("source"),
        "group_frames": F.sum(when(col("source") == col("target"), col("frames"))),
        "first_frame": F.min("first_frame"),
        "last_frame": F.max("last_frame"),
    }
    group_keys = ["game_id", "group_event_id"]
    group_stats = members.groupBy(group_keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        members.select(*group_keys, col("source").alias("event_id"))
        .distinct()
        .join(group_stats, group_keys)
        .select("game_id", "event_id", "group_event_id", *aggregations)
    )
