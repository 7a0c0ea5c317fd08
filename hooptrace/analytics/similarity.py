"""Similarity search over plays by ball trajectory."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from hooptrace import court
from hooptrace.functions.columns import array_sum
from hooptrace.functions.geometry import POSITION
from hooptrace.operators.forest import approximate_neighbours
from hooptrace.operators.nearest import nearest_neighbours
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

PLAY_KEY = ["game_id", "event_id"]

SHAPE_POINTS = 8


def resample_plays(
    frames: DataFrame, value: Column, num_samples: int, min_frames: int
) -> DataFrame:
    """Collect ``value`` into ``samples`` at evenly spaced frames per play, including both endpoints.

    ``frames`` has one row per play and ``frame_seq``. Plays shorter than ``min_frames`` are dropped.
    """
    frames = stage(frames.select(*PLAY_KEY, "frame_seq", value.alias("value")))
    frame_count = col("group_size")
    sample_row_numbers = [
        floor(index * (frame_count - 1) / (num_samples - 1)) + 1
        for index in range(num_samples)
    ]
    return (
        SequenceSpec.numbered_by(frames, PLAY_KEY, "frame_seq")
        .ranked(frames)
        .filter(
            (frame_count >= max(min_frames, num_samples))
            & col("row_no").isin(sample_row_numbers)
        )
        .groupBy(PLAY_KEY)
        .agg(
            sort_array(collect_list(struct("row_no", "value")))["value"].alias(
                "samples"
            )
        )
    )


def compute_play_shapes(tracking: Tracking) -> DataFrame:
    """Resample the ball trajectory at evenly spaced frames for each play of at least one second."""
    ball = tracking.of_ball().positions().filter(col("event_id").isNotNull())
    return resample_plays(
        ball, struct(*POSITION), SHAPE_POINTS, court.FRAMES_PER_SECOND
    )


def _cosine_coefficients(samples: Column) -> Column:
    """Apply an orthonormal discrete cosine transform (DCT-II) to a sampled trajectory.

    The transform preserves distances but concentrates most of the variance in a few dimensions,
    which lets bounding boxes prune far more candidate plays.
    """
    index = np.arange(SHAPE_POINTS)
    basis_vectors = np.cos(np.pi * np.outer(index, index + 0.5) / SHAPE_POINTS)
    basis = array(*(lit(vector / np.linalg.norm(vector)) for vector in basis_vectors))

    def apply_dct(coordinates: Column) -> Column:
        return transform(
            basis,
            lambda vector: array_sum(zip_with(vector, coordinates, lambda a, b: a * b)),
        )

    return concat(*(apply_dct(samples[axis]) for axis in POSITION))


def find_similar_plays(
    tracking: Tracking, k: int = 5, exact: bool = False
) -> DataFrame:
    """Find each play's ``k`` nearest neighbours by ball trajectory, across all games.

    The default approximate search returns exact distances with at least 90% recall. An ``exact``
    search has full recall, but its cost per play grows with the number of plays.
    """
    features = compute_play_shapes(tracking).select(
        struct(*PLAY_KEY).alias("item"),
        _cosine_coefficients(col("samples")).alias("point"),
    )
    if exact:
        neighbours = nearest_neighbours(features, 2 * SHAPE_POINTS, k)
    else:
        neighbours = approximate_neighbours(features, k)
    return neighbours.select(
        "item.*",
        "place",
        col("neighbour.game_id").alias("other_game_id"),
        col("neighbour.event_id").alias("other_event_id"),
        "distance",
    )
