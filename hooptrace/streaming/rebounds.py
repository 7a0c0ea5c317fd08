"""Streaming tables for rebound statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hooptrace.analytics.events import get_latest_events, rebound_box_score
from hooptrace.analytics.rebounds import filter_rebound_events
from hooptrace.jobs.incremental import DerivedTable
from hooptrace.operators.plays import (
    PLAY_TRACK,
    as_play_tracks,
    filter_shot_clock_present,
    join_event_actor,
)
from hooptrace.sources import schemas


class LiveReboundTotals(DerivedTable):
    """The rebound box score. A correction retracts the counts of the event it replaces."""

    name = "live_rebound_totals"
    feeds = {"play_by_play": schemas.PLAY_BY_PLAY.fieldNames()}
    columns = "game_id bigint, player_id bigint, rebound_events bigint, offensive int, defensive int"
    games_per_partition = 64

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        return get_latest_events(df)

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        return rebound_box_score(get_latest_events(history["play_by_play"]))


class ReboundFrames(DerivedTable):
    """The rebounder's tracking frames for each rebound event, regardless of feed arrival order."""

    name = "rebound_frames"
    feeds = {
        "moments": (*PLAY_TRACK, "frame_seq", "shot_clock"),
        "play_by_play": (
            "game_id",
            "eventnum",
            "eventmsgtype",
            "homedescription",
            "visitordescription",
            "player1_id",
        ),
    }
    columns = "game_id bigint, event_id bigint, player_id bigint, frame_seq bigint, shot_clock float"
    unit = ("event_id", "player_id")

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        if feed == "moments":
            return filter_shot_clock_present(df).dropna(subset=list(PLAY_TRACK))
        return as_play_tracks(filter_rebound_events(df)).select(*PLAY_TRACK).distinct()

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        return (
            join_event_actor(history["moments"], history["play_by_play"])
            .groupBy(*PLAY_TRACK, "frame_seq")
            .agg(F.max("shot_clock").alias("shot_clock"))
        )


def summarize_rebound_frames(frames: DataFrame) -> DataFrame:
    """Aggregate :class:`ReboundFrames` per rebound: frame count, frame range and max shot clock."""
    return frames.groupBy(*PLAY_TRACK).agg(
        count("*").alias("frames"),
        F.min("frame_seq").alias("first_frame"),
        F.max("frame_seq").alias("last_frame"),
        F.max("shot_clock").alias("top_shot_clock"),
    )
