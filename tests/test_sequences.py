"""Check that window functions return the same results over split and unsplit groups."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lit, spark_partition_id

from hooptrace import settings
from hooptrace.operators.blocks import (
    assign_blocks,
    consecutive_spans,
    explode_spans,
    map_track_blocks,
)
from hooptrace.operators.sequences import SequenceSpec, transform_sequences
from hooptrace.operators.skew import split_skewed_groups
from tests.support import make_moment, session_settings, create_tracking, collect_sorted

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def generate_sparse_sequence(seed):
    """Generate ascending (frame, value) pairs with runs, short gaps and multi-block gaps."""
    rng = random.Random(seed)
    frames = accumulate(rng.choices([1, 2, 40], [12, 2, 1], k=80), initial=-60)
    return [(frame, rng.randrange(3)) for frame in frames]


GROUPS = {
    None: generate_sparse_sequence(0),
    1: generate_sparse_sequence(1),
    2: [(5, 1)],
}


@pytest.fixture
def rows(spark):
    records = [
        (key, frame, value) for key, group in GROUPS.items() for frame, value in group
    ]
    return spark.createDataFrame(records, "game_id long, frame_seq long, value long")


def test_sliding_window_crosses_block_boundaries(rows):
    def build_window_columns(window):
        return {"around": collect_list("value").over(window.rowsBetween(-2, 3))}

    result_df = SequenceSpec.numbered_by(rows, ["game_id"], "frame_seq").nearby(
        rows, build_window_columns, before=2, after=3
    )
    assert collect_sorted(result_df, "game_id", "frame_seq", "around") == [
        (key, frame, [value for _, value in group[max(index - 2, 0) : index + 4]])
        for key, group in GROUPS.items()
        for index, (frame, _) in enumerate(group)
    ]


def test_runs_are_numbered_across_blocks(rows):
    spec = SequenceSpec.numbered_by(rows, ["game_id"], "frame_seq")
    result_df = spec.number_runs(
        rows, lambda window: lag("value").over(window) == col("value"), "run"
    )
    assert collect_sorted(result_df, "game_id", "frame_seq", "run") == [
        (key, frame, run_no)
        for key, group in GROUPS.items()
        for run_no, (_, run) in enumerate(groupby(group, key=lambda row: row[1]), 1)
        for frame, _ in run
    ]


def test_spans_merge_across_blocks_and_explode_to_original_frames(rows):
    spans_df = consecutive_spans(assign_blocks(rows), [], {"value": F.sum})
    expected = []
    for key, group in GROUPS.items():
        for _, span in groupby(enumerate(group), key=lambda row: row[1][0] - row[0]):
            frames, values = zip(*(row for _, row in span))
            expected.append((key, frames[0], frames[-1], sum(values)))
    assert collect_sorted(spans_df) == expected
    frame_key = ("game_id", "frame_seq")
    assert collect_sorted(explode_spans(spans_df), *frame_key) == collect_sorted(
        rows, *frame_key
    )


def test_only_skewed_groups_are_split_out(spark, rows):
    regular_df, skewed_df = split_skewed_groups(rows, ["game_id"])
    assert collect_sorted(regular_df) == [(2, 5, 1)]
    assert skewed_df.count() == rows.count() - 1
    assert split_skewed_groups(rows, ["frame_seq"])[1] is None
    with session_settings(spark, {settings.LISTED_KEYS.key: 1}):
        regular_df, skewed_df = split_skewed_groups(rows, ["game_id"])
    assert (regular_df.count(), skewed_df.count()) == (0, rows.count())


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    skewed_df = spark.range(40_000, numPartitions=8).select(
        lit(1).alias("key"), lit(0).alias("order")
    )

    def add_row_numbers(df, spec):
        return spec.running_totals(df, row_no=lit(1)).withColumn(
            "task", spark_partition_id()
        )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_pdf = transform_sequences(
            skewed_df, ["key"], ["order"], add_row_numbers
        ).toPandas()
    assert sorted(numbered_pdf["row_no"]) == list(range(1, 40_001))
    assert numbered_pdf["task"].value_counts().max() < 40_000 / 3


def test_map_track_blocks_keeps_tracks_intact_across_arrow_batches(spark):
    tracking = create_tracking(
        spark,
        [make_moment(n, player) for n in range(40) for player in (1, 2) if n != 9],
    )

    def get_segment_starts(columns):
        return {
            name: columns[name][columns["opens_piece"]]
            for name in ("player_id", "frame_seq")
        }

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        blocks_df = tracking.tracks(length=32).select(
            "game_id", "block", "player_id", "frame_seq"
        )
        starts = collect_sorted(
            map_track_blocks(
                blocks_df,
                get_segment_starts,
                "player_id long, frame_seq long",
                rows_at_once=5,
            )
        )
    assert starts == [(player, frame) for player in (1, 2) for frame in (0, 10, 32)]
