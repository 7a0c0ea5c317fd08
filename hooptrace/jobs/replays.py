"""Export plays as self-contained JSON documents for a replay viewer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    flatten,
    size,
    sort_array,
    struct,
    zip_with,
)

from hooptrace import court
from hooptrace.functions.columns import array_sum, floor_to
from hooptrace.functions.geometry import distance, position_of
from hooptrace.functions.text import coalesce_descriptions
from hooptrace.operators.blocks import BLOCK, assign_blocks
from hooptrace.operators.tasks import repartition_by_keys
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import table_path

_PLAY_KEY = ["game_id", "event_id"]
_EXPORT_COLUMNS = (
    "player_id",
    "team_id",
    "quarter",
    "game_clock",
    "shot_clock",
    "x_m",
    "y_m",
    "height_m",
)

# A clip's frame numbers are grouped into buckets of this size to keep array lookups fast.
_FRAMES_PER_BUCKET = 64

# Only the document fields needed for the index. The JSON reader skips the rest.
_INDEX_INPUT_SCHEMA = """
    game_id bigint, event_id bigint, description string,
    frames array<struct<
        frame_seq: bigint, positions: array<struct<player_id: bigint, x_m: double, y_m: double>>
    >>
"""


def build_play_documents(
    moments_df: DataFrame, events_df: DataFrame, tracking: Tracking
) -> DataFrame:
    """Build one row per play with its ids, nullable ``description`` and ordered ``frames``.

    A play contains the cleaned ``positions``, sorted by player, of every frame ever delivered in
    its clip, so shared frames appear in each overlapping play. Plays with no positions are omitted.
    Rows are deduplicated and aggregated by frame before being grouped by play, so document size
    grows only with clip length.
    """
    frames_df = (
        tracking.tracks()
        .groupBy("frame_seq", *BLOCK)
        .agg(sort_array(collect_list(struct(*_EXPORT_COLUMNS))).alias("positions"))
    )
    bucket_start = floor_to("frame_seq", _FRAMES_PER_BUCKET)
    clips_df = (
        assign_blocks(
            moments_df.select(*_PLAY_KEY, "frame_seq")
            .dropna(subset="event_id")
            .distinct()
        )
        .groupBy(*BLOCK, "event_id", bucket_start.alias("stretch"))
        .agg(collect_list("frame_seq").alias("clip"))
    )
    # Using only the block as the join key preserves the frames' partitioning and avoids a shuffle.
    in_bucket = (col("frame_seq") - col("stretch")).between(0, _FRAMES_PER_BUCKET - 1)
    in_clip = in_bucket & array_contains("clip", col("frame_seq"))
    play_frames_df = (
        frames_df.join(clips_df, list(BLOCK))
        .filter(in_clip)
        .select(*_PLAY_KEY, "frame_seq", "positions")
    )
    descriptions_df = events_df.select(
        "game_id",
        col("eventnum").alias("event_id"),
        coalesce_descriptions().alias("description"),
    )
    return (
        repartition_by_keys(play_frames_df, _PLAY_KEY, tracking.tasks)
        .groupBy(_PLAY_KEY)
        .agg(sort_array(collect_list(struct("frame_seq", "positions"))).alias("frames"))
        .join(descriptions_df, _PLAY_KEY, "left")
        .select(*_PLAY_KEY, "description", "frames")
    )


def export_plays(
    documents_df: DataFrame,
    output_dir: str,
    name: str = "play_replays",
    compression: str = "gzip",
) -> DataFrame:
    """Write :func:`build_play_documents` output as JSON Lines and return an index of the export.

    Overwrites any existing export called ``name`` in ``output_dir``. Every position repeats its
    field names, so uncompressed files (``compression="none"``) are several times larger.
    """
    spark = documents_df.sparkSession
    path = table_path(spark, output_dir, name)
    writer = documents_df.write.option("zlib.compress.level", "THREE")
    writer.json(path, mode="overwrite", compression=compression, ignoreNullFields=False)
    return build_replay_index(
        spark.read.json(path, _INDEX_INPUT_SCHEMA, mode="FAILFAST")
    )


def build_replay_index(documents_df: DataFrame) -> DataFrame:
    """Summarize each document's size, players and ball distance, including across tracking gaps."""
    entity_ids = col("everyone.player_id")
    ball_positions = col("ball")
    step_distances = zip_with(
        ball_positions,
        F.slice(ball_positions, 2, size(ball_positions)),
        lambda start, end: distance(position_of(start), position_of(end)),
    )
    player_ids = F.filter(
        array_distinct(entity_ids), lambda player_id: player_id > court.BALL_ID
    )
    return (
        documents_df.withColumn("everyone", flatten("frames.positions"))
        .withColumn(
            "ball", F.filter("everyone", lambda row: row["player_id"] == court.BALL_ID)
        )
        .select(
            *_PLAY_KEY,
            "description",
            size("frames").cast("long").alias("frames"),
            size("everyone").cast("long").alias("positions"),
            array_min("frames.frame_seq").alias("first_frame"),
            array_max("frames.frame_seq").alias("last_frame"),
            sort_array(player_ids).alias("player_ids"),
            array_sum(array_compact(step_distances)).alias("ball_path_m"),
        )
    )
