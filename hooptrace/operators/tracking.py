"""Deduplicated tracking data: exactly one position per game, frame and player or ball.

Clips can overlap, be delivered twice or be remeasured, so the tracking feed has multiple rows for
many positions. :class:`Tracking` deduplicates them in the same shuffle that partitions them for
analysis, so most analyses shuffle the feed only once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    lag,
    sort_array,
    struct,
    when,
)

from hooptrace import settings
from hooptrace.functions.columns import floor_to, null_as_false, nulls_last
from hooptrace.functions.geometry import POSITION, Point
from hooptrace.functions.units import feet_to_metres, metre_columns
from hooptrace.operators.blocks import BLOCK, assign_blocks
from hooptrace.operators.ranking import first_per_key
from hooptrace.operators.sieve import matching, bloom_prefilter
from hooptrace.operators.skew import split_skewed_groups
from hooptrace.operators.tasks import (
    fits_broadcast,
    repartition_by_keys,
    estimate_partition_count,
)
from hooptrace.operators.tracks import is_ball, is_player

BALL: Point = ("ball_x_m", "ball_y_m")

_REQUIRED_COLUMNS = ("team_id", "quarter", "game_clock", "x_loc", "y_loc")
_TIE_BREAKS = (
    "event_id",
    "quarter",
    "team_id",
    "x_loc",
    "y_loc",
    "radius",
    "game_clock",
    "shot_clock",
)
_BALL_FIELDS = (
    "x_m",
    "y_m",
    "height_m",
    "quarter",
    "event_id",
    "game_clock",
    "shot_clock",
)


def is_valid_position() -> Column:
    """Check that a row is a player or the ball and has all required values. Never returns null."""
    is_valid = null_as_false(is_player() | is_ball())
    for name in _REQUIRED_COLUMNS:
        is_valid &= col(name).isNotNull()
    return is_valid


def rejection_reason() -> Column:
    """Return the comma-separated names of the columns that fail validation in a tracking row."""
    invalid_id = when(~null_as_false(is_player() | is_ball()), "player_id")
    return concat_ws(
        ",", invalid_id, *(when(col(name).isNull(), name) for name in _REQUIRED_COLUMNS)
    )


def _deduplication_order() -> list[Column]:
    """Order by latest ``received_at``. The other columns only break ties deterministically."""
    return [desc("received_at"), *nulls_last(*_TIE_BREAKS)]


def _position_columns() -> list[Column | str]:
    return [
        "game_id",
        "frame_seq",
        "player_id",
        "team_id",
        "quarter",
        "event_id",
        *metre_columns(),
        feet_to_metres("radius").alias("height_m"),
        "game_clock",
        "shot_clock",
    ]


def deduplicate_positions(valid_rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest of the valid tracking rows for each position.

    ``partition_cols`` must be derived from game and frame. Input already partitioned by them is
    not shuffled.
    """
    return first_per_key(
        valid_rows,
        ["frame_seq", "player_id", "game_id", *partition_cols],
        _deduplication_order(),
    )


def as_positions(deduplicated: DataFrame) -> DataFrame:
    """Select the position columns, in metres, from the output of :func:`deduplicate_positions`."""
    return deduplicated.select(_position_columns())


@dataclass(frozen=True, eq=False)
class Tracking:
    """Validated, deduplicated positions, accessible by row, by track or by frame.

    Blocks are distributed across ``tasks`` partitions, or Spark's default if unset.
    """

    rows: DataFrame
    is_clean: bool
    player_fields: tuple[str, ...] = ("player_id", "team_id", "x_m", "y_m")
    tasks: int | None = None

    @classmethod
    def from_moments(cls, moments: DataFrame) -> Tracking:
        """Build from the raw tracking feed, validating and deduplicating it on the fly.

        Blocks skewed by duplicates are deduplicated before the block shuffle.
        """
        rows, skewed = split_skewed_groups(assign_blocks(moments), BLOCK)
        rows = rows.filter(is_valid_position())
        if skewed is not None:
            rows = rows.unionByName(
                deduplicate_positions(skewed.filter(is_valid_position()))
            )
        return cls(
            rows.drop("block"), is_clean=False, tasks=estimate_partition_count(moments)
        )

    @classmethod
    def from_positions(cls, positions: DataFrame) -> Tracking:
        """Build from already cleaned positions, such as the stored ``canonical_positions``."""
        return cls(positions, is_clean=True)

    def of_players(self) -> Tracking:
        """Return a copy with only the player rows."""
        return replace(self, rows=self.rows.filter(is_player()))

    def of_ball(self) -> Tracking:
        """Return a copy with only the ball rows."""
        return replace(self, rows=self.rows.filter(is_ball()))

    def with_player_fields(self, *fields: str) -> Tracking:
        """Return a copy whose :meth:`frames` also includes ``fields`` in each player struct."""
        return replace(self, player_fields=(*self.player_fields, *fields))

    def only_frames(self, condition: Column) -> Tracking:
        """Filter frames by a condition on ``game_id`` and ``frame_seq``."""
        return replace(self, rows=self.rows.filter(condition))

    def at_frames(self, target_frames: DataFrame) -> Tracking:
        """Keep only the frames whose ``game_id`` and ``frame_seq`` are in ``target_frames``."""
        keys = ["game_id", "frame_seq"]
        return replace(
            self, rows=matching(self.rows, target_frames.select(keys).distinct(), keys)
        )

    def around_frames(
        self, target_frames: DataFrame, max_offset: int, *extra_keys: str
    ) -> Tracking:
        """Prefilter to frames within ``max_offset`` of ``target_frames``. May keep extra frames.

        Frames are matched in short buckets to keep the lookup table small. ``extra_keys``, such as
        the player ID, restrict each bucket to rows that also match ``target_frames`` on those keys.
        """
        keys = ["game_id", "_stretch", *extra_keys]
        bucket_size = 2 * (max_offset + 1)
        edge_buckets = [
            floor_to(col("frame_seq") + offset, bucket_size)
            for offset in (-max_offset, max_offset)
        ]
        buckets = target_frames.select(
            "game_id", *extra_keys, explode(array(edge_buckets)).alias("_stretch")
        )
        rows = self.rows.withColumn("_stretch", floor_to("frame_seq", bucket_size))
        return replace(self, rows=bloom_prefilter(rows, buckets, keys).drop("_stretch"))

    def frame_numbers(self) -> DataFrame:
        """Return the distinct ``game_id`` and ``frame_seq`` pairs with at least one position."""
        return self.rows.select("game_id", "frame_seq").distinct()

    def positions(self) -> DataFrame:
        """Return one row per game, frame and player or ball, in metres."""
        return self.tracks().drop("block", "is_own")

    def positions_with(self, game_lookup: DataFrame) -> DataFrame:
        """Left join :meth:`positions` to ``game_lookup``, which has one row per game.

        If the table is too large to broadcast, each row is replicated to every block of its game.
        Listing the blocks costs an extra scan, but the join then reuses the block shuffle and
        avoids moving a whole game into one partition. In both cases, positions with a null
        ``frame_seq`` get nulls in the joined columns.
        """
        if fits_broadcast(game_lookup):
            games = broadcast(game_lookup.withColumnRenamed("game_id", "_game"))
            join_condition = [
                col("game_id") == col("_game"),
                col("frame_seq").isNotNull(),
            ]
            return self.positions().join(games, join_condition, "left").drop("_game")
        blocks = (
            assign_blocks(self.rows)
            .select(*BLOCK)
            .distinct()
            .join(game_lookup, "game_id")
        )
        return self.tracks().join(blocks, list(BLOCK), "left").drop("block", "is_own")

    def tracks(
        self, before: int = 0, after: int = 0, length: int | None = None
    ) -> DataFrame:
        """Return positions partitioned by block, for use with ``frame_window("player_id")``.

        Each block is padded with the ``before`` preceding frames and ``after`` following frames.
        """
        return self._in_blocks("player_id", "frame_seq", before, after, length)

    def frames(self, before: int = 0, after: int = 0) -> DataFrame:
        """Return one row per frame, partitioned by block, for use with ``frame_window()``.

        ``players`` is an array sorted by ID with one element per player, so its size is bounded by
        the number of registered players. Ball columns are prefixed with ``ball_`` and are null if
        the frame has no ball.
        """
        player_struct = when(is_player(), struct(*self.player_fields))
        ball_columns = [
            F.max(when(is_ball(), col(name))).alias(f"ball_{name}")
            for name in _BALL_FIELDS
        ]
        return (
            self._in_blocks("frame_seq", "player_id", before, after, None)
            .groupBy("frame_seq", *BLOCK, "is_own")
            .agg(
                sort_array(collect_list(player_struct)).alias("players"), *ball_columns
            )
        )

    def players_with_ball(self) -> DataFrame:
        """Return player positions with the frame's ``ball_x_m`` and ``ball_y_m``, or nulls."""
        window = Window.partitionBy("frame_seq", *BLOCK)
        ball_columns = {
            f"ball_{axis}": F.max(when(is_ball(), col(axis))).over(window)
            for axis in POSITION
        }
        rows = self._in_blocks("frame_seq", "player_id", 0, 0, None)
        return (
            rows.withColumns(ball_columns).filter(is_player()).drop("block", "is_own")
        )

    def _in_blocks(
        self,
        partition_col: str,
        order_col: str,
        before: int,
        after: int,
        length: int | None,
    ) -> DataFrame:
        """Repartition by block and deduplicate, sorting by ``partition_col`` then ``order_col``."""
        length = length or settings.BLOCK_LENGTH.of(self.rows.sparkSession)
        rows = repartition_by_keys(
            assign_blocks(self.rows, before, after, length), BLOCK, self.tasks
        )
        if not self.is_clean:
            window = Window.partitionBy(partition_col, *BLOCK).orderBy(
                order_col, *_deduplication_order()
            )
            rows = (
                rows.withColumn(
                    "_superseded",
                    lag(order_col).over(window).eqNullSafe(col(order_col)),
                )
                .filter(~col("_superseded"))
                .select(*_position_columns(), "block")
            )
        return rows.withColumn("is_own", floor_to("frame_seq", length) == col("block"))
