"""Streaming tables for player distance, speed zones, time on court and positions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, unix_micros

from hooptrace.analytics.distance import PLAYER_GAME_KEY, compute_game_distance
from hooptrace.analytics.speed import compute_zone_frames, compute_zone_totals
from hooptrace.functions.units import MICROS_PER_SECOND, seconds_between
from hooptrace.jobs.incremental import DerivedTable, IncrementalTable
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracks import TRACK, TRACK_COLUMNS, filter_players
from hooptrace.sources.batch_log import Touched


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class _TrackTotals(DerivedTable):
    """Totals stored per track, so that a batch does not recompute finished quarters."""

    feeds = {"moments": TRACK_COLUMNS}
    unit = ("player_id", "quarter")

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        return filter_players(df)


class LiveGameDistance(_TrackTotals):
    """Distance in metres per player and game. Late rows are inserted into the track in order."""

    name = "live_game_distance"
    columns = (
        "game_id bigint, player_id bigint, quarter int, n_rows bigint, metres double"
    )

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        return compute_game_distance(history["moments"], TRACK)

    def read(self) -> DataFrame:
        return super().read().groupBy(PLAYER_GAME_KEY).agg(*_sums("n_rows", "metres"))


class LiveSpeedZones(_TrackTotals):
    """Run count and distance in metres per player, game and speed zone."""

    name = "live_speed_zones"
    columns = """
        game_id bigint, player_id bigint, quarter int, speed_zone string, number_of_runs bigint,
        total_distance double
    """

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        return compute_zone_totals(compute_zone_frames(history["moments"]), TRACK)

    def read(self) -> DataFrame:
        by_zone = super().read().groupBy(*PLAYER_GAME_KEY, "speed_zone")
        return by_zone.agg(*_sums("number_of_runs", "total_distance"))


class PlayerSessions(DerivedTable):
    """Sessions of continuous tracking for each player. A late row can merge two sessions.

    Event time is bucketed into slots the length of the session gap. All observations in a slot
    belong to the same session, so only per-slot aggregates need to be kept as state.
    """

    name = "player_sessions"
    feeds = {"moments": (*PLAYER_GAME_KEY, "frame_seq", "captured_at")}
    columns = """
        game_id bigint, player_id bigint, first_seen timestamp, last_seen timestamp,
        first_frame bigint, last_frame bigint, n_rows bigint
    """
    unit = ("player_id",)
    games_per_partition = 64
    max_pause_seconds = 1.5

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        slot = floor(
            unix_micros("captured_at") / (self.max_pause_seconds * MICROS_PER_SECOND)
        )
        observations = filter_players(df).select(
            *PLAYER_GAME_KEY,
            slot.alias("slot"),
            *(col("captured_at").alias(name) for name in ("first_seen", "last_seen")),
            *(col("frame_seq").alias(name) for name in ("first_frame", "last_frame")),
            lit(1).alias("n_rows"),
        )
        return self._merge(observations, "slot")

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        def is_same_session(window: WindowSpec) -> Column:
            gap_seconds = seconds_between(lag("last_seen").over(window), "first_seen")
            return gap_seconds <= self.max_pause_seconds

        slots = self._merge(history["moments"], "slot")
        sequence_spec = SequenceSpec.numbered_by(slots, PLAYER_GAME_KEY, "slot")
        return self._merge(
            sequence_spec.number_runs(slots, is_same_session, "session_no"),
            "session_no",
        )

    @staticmethod
    def _merge(intervals: DataFrame, group_col: str) -> DataFrame:
        return intervals.groupBy(*PLAYER_GAME_KEY, group_col).agg(
            *(F.min(name).alias(name) for name in ("first_seen", "first_frame")),
            *(F.max(name).alias(name) for name in ("last_seen", "last_frame")),
            F.sum("n_rows").alias("n_rows"),
        )


class DistinctPositions(IncrementalTable):
    """The deduplicated tracking feed. Each position is appended once and never updated."""

    name = "distinct_positions"
    feeds = {"moments": ("game_id", "frame_seq", "player_id", "x_loc", "y_loc")}
    columns = (
        "game_id bigint, frame_seq bigint, player_id bigint, x_loc float, y_loc float"
    )
    unit = ("frame_seq div 256",)

    def _take_in(self, batch_no: int, batch: Mapping[str, DataFrame]) -> None:
        incoming_df = self._entries(batch["moments"].dropna())
        output_log = self._current(batch_no)
        existing_df = self._stored(output_log.read(batch_no, Touched.by(incoming_df)))
        output_log.append(
            batch_no,
            incoming_df.distinct().join(existing_df, existing_df.columns, "left_anti"),
        )

    def _stored(self, entries: DataFrame) -> DataFrame:
        return entries.select(*self.feeds["moments"])
