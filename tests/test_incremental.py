"""Tests for incremental and streaming tables: late data, batch retries and failure recovery."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from hooptrace import settings, storage
from hooptrace.court import EventType
from hooptrace.jobs.batches import BatchCheckpoint
from hooptrace.jobs.incremental import catch_up
from hooptrace.jobs.tables import CanonicalPositions, CurrentEvents, GameDistances
from hooptrace.sources.batch_log import BatchLog
from hooptrace.streaming.rebounds import LiveReboundTotals, ReboundFrames
from hooptrace.streaming.runner import replay, start_stream
from hooptrace.streaming.tracks import (
    DistinctPositions,
    LiveGameDistance,
    PlayerSessions,
)
from hooptrace.streaming.windows import FeedHealth
from tests.support import (
    assert_same_rows,
    after_tip_off,
    make_event,
    failing_once,
    minutes,
    make_moment,
    capture_scan_row_counts,
    session_settings,
    make_moment_metres,
    table,
    collect_sorted,
)

REBOUND = EventType.REBOUND


def apply(target, batch_no, **rows_by_feed):
    """Apply one batch to the target table and return its contents. Omitted feeds are empty."""
    target.apply(
        batch_no,
        {
            feed: table(target.spark, feed, rows_by_feed.get(feed, []))
            for feed in target.feeds
        },
    )
    return target.read()


def test_positions_are_upserted_and_invalid_rows_quarantined(spark, tmp_path):
    target = CanonicalPositions(spark, str(tmp_path))
    initial_rows = [make_moment_metres(0, 7, 1, 0), make_moment_metres(1, 7, 1, 0)]
    late_rows = [
        make_moment_metres(0, 7, 2, 0, received_at=after_tip_off(99)),
        make_moment_metres(1, None, 2, 0, y_loc=None, received_at=after_tip_off(99)),
    ]
    for batch_no, rows in [
        (0, initial_rows),
        (1, late_rows),
        (1, late_rows),
        (0, initial_rows),
    ]:
        apply(target, batch_no, moments=rows)
    assert collect_sorted(target.read(), "frame_seq", "x_m") == [
        (0, pytest.approx(2)),
        (1, pytest.approx(1)),
    ]
    quarantined_rows = collect_sorted(
        target.quarantined(), "frame_seq", "reason", "batch_no"
    )
    assert quarantined_rows == [(1, "player_id,y_loc", 1)]


def test_positions_shuffle_once_on_write_and_only_if_updated_on_read(
    spark, tmp_path, capsys, monkeypatch
):
    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        original_write(writer, *args)

    target = CanonicalPositions(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        current_df = apply(
            target, 0, moments=[make_moment(1000 * n, game_id=n % 3) for n in range(12)]
        )
        assert len(re.findall(r"Exchange\nInput.*x_loc", capsys.readouterr().out)) == 1
        current_df.explain()
    unchanged_rows_plan = capsys.readouterr().out.split("FileScan")[0]
    assert "Exchange" not in unchanged_rows_plan and current_df.count() == 12
    assert len(list(Path(target.path).glob("current/**/*.parquet"))) == 1


def test_positions_are_scanned_three_times_on_write_and_twice_on_read(spark, tmp_path):
    def write_batch(name, rows):
        return {
            "moments": storage.write_table(
                table(spark, "moments", rows), str(tmp_path), name
            )
        }

    first_batch = write_batch(
        "first", [make_moment(n, game_id=1 + n // 900) for n in range(1000)]
    )
    late_batch = write_batch(
        "late",
        [make_moment(899 + n, received_at=after_tip_off(99)) for n in range(5000)],
    )
    target = CanonicalPositions(spark, str(tmp_path))
    with session_settings(
        spark, {settings.SKEW_THRESHOLD_ROWS.key: 500, settings.BLOCK_LENGTH.key: 256}
    ):
        assert (
            1000
            <= sum(capture_scan_row_counts(spark, lambda: target.apply(0, first_batch)))
            < 3.5 * 1000
        )
        assert (
            5000
            <= sum(capture_scan_row_counts(spark, lambda: target.apply(1, late_batch)))
            < 4 * 5000
        )
    assert (
        5999
        <= sum(capture_scan_row_counts(spark, lambda: target.read().collect()))
        < 2.5 * 5999
    )
    assert target.read().count() == 5999


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_upsert_handles_nulls_duplicates_and_empty_batches_regardless_of_partitioning(
    spark, tmp_path, tiny_tasks, listed_keys
):
    def make_late_moment(frame, **overrides):
        return make_moment(frame, received_at=after_tip_off(99), **overrides)

    edge_cases = [
        make_moment(0, game_id=2, frame_seq=None),
        make_moment(0, game_id=2, event_id=None),
        make_moment(600),
    ]
    batches = [
        [],
        [make_moment(0)] * 30 + [make_moment(10)] * 30 + edge_cases * 2,
        [
            make_late_moment(0, event_id=5),
            make_late_moment(0, game_id=2, frame_seq=None, event_id=6),
            make_late_moment(600, x=None),
        ],
        [make_late_moment(10, player=None)] * 30,
    ]
    target = CanonicalPositions(spark, str(tmp_path))
    with session_settings(spark, {settings.LISTED_KEYS.key: listed_keys}):
        snapshots = [
            collect_sorted(
                apply(target, batch_no, moments=rows),
                "game_id",
                "frame_seq",
                "event_id",
            )
            for batch_no, rows in enumerate(batches)
        ]
    initial_rows = [(1, 0, 1), (1, 10, 1), (1, 600, 1), (2, None, 1), (2, 0, None)]
    corrected_rows = [(1, 0, 5), (1, 10, 1), (1, 600, 1), (2, None, 6), (2, 0, None)]
    assert snapshots == [[], initial_rows, corrected_rows, corrected_rows]
    assert target.quarantined().count() == 31


def test_duplicate_event_does_not_create_new_version(spark, tmp_path):
    target = CurrentEvents(spark, str(tmp_path))
    event = make_event(1, REBOUND, 7, "first")
    apply(
        target,
        0,
        play_by_play=[
            event,
            make_event(1, REBOUND, 8, None, received_at=after_tip_off(99)),
        ],
    )
    current_df = apply(target, 1, play_by_play=[event])
    assert collect_sorted(
        current_df, "player1_id", "visitordescription", "versions"
    ) == [(8, None, 2)]


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_batch_recomputes_only_affected_keys(spark, tmp_path, monkeypatch, listed_keys):
    target = GameDistances(spark, str(tmp_path))
    rows = [
        make_moment_metres(frame, 7, 0, 0, game_id=game_id)
        for game_id in (1, 2, 99)
        for frame in (0, 2)
    ]
    apply(target, 0, moments=[*rows, make_moment_metres(0, 8, 0, 0)])
    files_before = set(Path(target.path).glob("**/*.parquet"))

    def derive_spy(history):
        recomputed_keys.extend(
            collect_sorted(history["moments"], "game_id", "player_id")
        )
        return GameDistances.derive(target, history)

    recomputed_keys = []
    monkeypatch.setattr(target, "derive", derive_spy)
    with session_settings(spark, {settings.LISTED_KEYS.key: listed_keys}):
        current_df = apply(
            target,
            1,
            moments=[make_moment_metres(1, 7, 5, 0)],
            minutes_played=[minutes(60, 99)],
        )
    assert collect_sorted(current_df, "game_id", "player_id", "metres", "sec") == [
        (1, 7, pytest.approx(10), None),
        (1, 8, 0, None),
        (2, 7, 0, None),
        (99, 7, 0, 60),
    ]
    assert recomputed_keys == [(1, 7)] * 3 + [(99, 7)] * 2
    assert files_before < set(Path(target.path).glob("**/*.parquet"))


def test_compaction_limits_file_count_over_many_batches(spark, tmp_path):
    def make_batch(n):
        return spark.range(n, n + 1, numPartitions=1).selectExpr("1L AS game_id", "id")

    log = BatchLog(spark, str(tmp_path), make_batch(0).schema, games_per_partition=16)
    for batch_no in range(35):
        log.append(batch_no, make_batch(batch_no))
        if batch_no in (15, 16):
            log.append(batch_no, make_batch(batch_no))
    assert collect_sorted(log.read(35), "id", "batch_no") == [(n, n) for n in range(35)]
    assert len(list(tmp_path.glob("**/*.parquet"))) == 8


def test_compaction_drops_superseded_rows(spark, tmp_path):
    target = FeedHealth(spark, str(tmp_path))
    for batch_no in range(5):
        current_df = apply(target, batch_no, moments=[make_moment(batch_no)])
    assert collect_sorted(current_df, "n_rows") == [(5,)]
    assert collect_sorted(
        spark.read.parquet(f"{target.path}/current/segment_4"), "n_rows"
    ) == [(4,)]


@pytest.mark.parametrize(
    ("kind", "run"),
    [
        (CanonicalPositions, catch_up),
        (CurrentEvents, catch_up),
        (GameDistances, catch_up),
        (FeedHealth, catch_up),
        (LiveGameDistance, replay),
    ],
)
def test_rows_with_equal_or_older_timestamps_are_not_lost_between_runs(
    spark, tmp_path, kind, run
):
    def make_sources(deliveries):
        rows_by_feed = {"moments": [], "play_by_play": [], "minutes_played": []}
        for game_id, seq, value, offset_sec in deliveries:
            common_fields = {
                "game_id": game_id,
                "received_at": after_tip_off(offset_sec),
            }
            rows_by_feed["moments"] += [
                make_moment_metres(seq, 7, value, 0, **common_fields),
                make_moment(seq, None, **common_fields),
            ]
            rows_by_feed["play_by_play"].append(
                make_event(seq, REBOUND, value, **common_fields)
            )
            rows_by_feed["minutes_played"].append(minutes(value, **common_fields))
        return {feed: table(spark, feed, rows_by_feed[feed]) for feed in kind.feeds}

    initial_deliveries = [(1, 1, 9, 10), (1, 3, 9, 20), (2, 1, 9, 20)]
    # Add a new row, a correction and an exact duplicate at the latest timestamp, plus two older rows.
    all_deliveries = [
        *initial_deliveries,
        (1, 4, 6, 20),
        (1, 3, 5, 20),
        (1, 3, 9, 20),
        (1, 2, 1, 5),
        (3, 1, 1, 5),
    ]
    incremental = kind(spark, f"{tmp_path}/twice")
    full_load = kind(spark, f"{tmp_path}/once")
    run(incremental, make_sources(initial_deliveries), batches=1)
    assert_same_rows(
        run(incremental, make_sources(all_deliveries)),
        catch_up(full_load, make_sources(all_deliveries), batches=1),
    )
    if kind is CanonicalPositions:
        assert incremental.quarantined().count() == len(all_deliveries)


def test_catch_up_resumes_after_failure_and_processes_new_rows(
    spark, tmp_path, monkeypatch
):
    def make_sources(n_frames):
        rows = [
            make_moment_metres(frame, 7, frame, 0, received_at=after_tip_off(frame))
            for frame in range(n_frames)
        ]
        return {"moments": table(spark, "moments", rows)}

    target = LiveGameDistance(spark, str(tmp_path))
    with failing_once(monkeypatch, LiveGameDistance, "derive", call_no=2):
        catch_up(target, make_sources(6))
    assert collect_sorted(target.read(), "n_rows") == [(2,)]
    resumed_df = catch_up(target, make_sources(8), batches=1)
    assert collect_sorted(resumed_df, "n_rows", "metres") == [(8, pytest.approx(7))]
    monkeypatch.delattr(LiveGameDistance, "derive")
    assert collect_sorted(catch_up(target, make_sources(8)), "n_rows") == [(8,)]


def test_stream_resumes_after_failure_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    target = LiveGameDistance(spark, str(tmp_path))
    for frame in (2, 0, 1):
        table(spark, "moments", [make_moment_metres(frame, 7, frame % 2, 0)]).coalesce(
            1
        ).write.mode("append").parquet(input_dir)

    def run_stream():
        start_stream(
            target, {"moments": input_dir}, files_per_batch=1, until_caught_up=True
        ).awaitTermination()

    # The second batch is already in the history when writing its result fails.
    with failing_once(monkeypatch, BatchLog, "append", call_no=4):
        run_stream()
    assert collect_sorted(target.read(), "n_rows") == [(1,)]
    run_stream()
    assert collect_sorted(target.read(), "n_rows", "metres") == [(3, pytest.approx(2))]
    with pytest.raises(ValueError, match="already fed by stream"):
        catch_up(target, {"moments": spark.read.parquet(input_dir)})


@pytest.mark.parametrize(
    ("owner", "method", "call_no"),
    [
        pytest.param(BatchCheckpoint, "advance", 3, id="while delivering"),
        pytest.param(BatchCheckpoint, "advance", 4, id="after the last write"),
        pytest.param(LiveGameDistance, "derive", 2, id="while streaming"),
    ],
)
def test_replay_resumes_after_failure(
    spark, tmp_path, monkeypatch, owner, method, call_no
):
    rows = [
        make_moment_metres(frame, 7, frame, 0, received_at=after_tip_off(-frame))
        for frame in range(4)
    ]
    sources = {"moments": table(spark, "moments", rows)}
    target = LiveGameDistance(spark, str(tmp_path))
    with failing_once(monkeypatch, owner, method, call_no):
        replay(target, sources, batches=2)
    assert collect_sorted(replay(target, sources), "n_rows", "metres") == [
        (4, pytest.approx(3))
    ]


def test_correction_retracts_rebound(spark, tmp_path):
    target = LiveReboundTotals(spark, str(tmp_path))
    versions = [(REBOUND, 7), (REBOUND, 8), (EventType.FOUL, 8)]
    totals = [
        collect_sorted(
            apply(
                target,
                batch_no,
                play_by_play=[
                    make_event(
                        1,
                        event_type,
                        player_id,
                        "Off:1 Def:0",
                        received_at=after_tip_off(batch_no),
                    )
                ],
            )
        )
        for batch_no, (event_type, player_id) in enumerate(versions)
    ]
    assert totals == [[(1, 7, 1, 1, 0)], [(1, 8, 1, 1, 0)], []]


def test_rebounds_and_frames_join_regardless_of_arrival_order(spark, tmp_path):
    target = ReboundFrames(spark, str(tmp_path))
    assert apply(
        target,
        0,
        moments=[make_moment(10, event_id=1)],
        play_by_play=[make_event(2, REBOUND, text="x")],
    ).isEmpty()
    matched_df = apply(
        target,
        1,
        moments=[make_moment(20, event_id=2)],
        play_by_play=[make_event(1, REBOUND, text="x")],
    )
    assert collect_sorted(matched_df, "event_id", "frame_seq") == [(1, 10), (2, 20)]


def test_late_row_merges_two_sessions(spark, tmp_path):
    target = PlayerSessions(spark, str(tmp_path))
    initial_df = apply(target, 0, moments=[make_moment(0), make_moment(75)])
    assert collect_sorted(initial_df, "first_frame", "last_frame") == [(0, 0), (75, 75)]
    merged_df = apply(
        target, 1, moments=[make_moment(37, captured_at=after_tip_off(1.5))]
    )
    assert collect_sorted(merged_df, "first_frame", "last_frame", "n_rows") == [
        (0, 75, 3)
    ]


def test_positions_are_deduplicated_within_and_across_batches(spark, tmp_path):
    target = DistinctPositions(spark, str(tmp_path))
    second_batch = [
        make_moment(0, event_id=2),
        make_moment(0, x=1.0),
        make_moment(1, x=None),
    ]
    for batch_no, rows in [
        (0, [make_moment(0), make_moment(0)]),
        (1, second_batch),
        (1, second_batch),
    ]:
        apply(target, batch_no, moments=rows)
    assert collect_sorted(target.read(), "frame_seq", "x_loc") == [(0, 0.0), (0, 1.0)]


def test_staging_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    (staged_file,) = storage.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in staged_file
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = Path(storage.scratch_folder(spark, "outer"))
    with storage.scratch_scope():
        inner_dir = Path(storage.scratch_folder(spark, "inner"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_write_table_overwrites_table_but_not_unrelated_files(spark, tmp_path):
    for n_rows in (3, 2):
        assert (
            storage.write_table(spark.range(n_rows), str(tmp_path), "numbers").count()
            == n_rows
        )
    (tmp_path / "numbers" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(ValueError, match="not a table name"):
        storage.write_table(spark.range(1), str(tmp_path), "")
