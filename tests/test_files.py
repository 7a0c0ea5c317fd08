"""Tests for CSV ingestion and report output. All file contents are synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit, nullif, raise_error

from hooptrace.jobs import reports
from hooptrace.jobs.file_loads import FeedTable, audit_files
from hooptrace.plans.statements import build_statement
from hooptrace.sources import schemas
from hooptrace.sources.csv_folder import read_csv
from hooptrace.sources.report_files import write_delimited
from hooptrace.sources.season import read_table
from hooptrace.storage import Location
from tests.support import (
    assert_same_rows,
    after_tip_off,
    failing_once,
    run_sql,
    session_settings,
    table,
    collect_sorted,
)


def write_files(folder, **bodies):
    folder.mkdir()
    for name, body in bodies.items():
        (folder / f"{name}.csv").write_bytes(body.encode())
    return str(folder)


def list_visible_files(folder):
    return sorted(
        path.name for path in Path(folder).iterdir() if not path.name.startswith(".")
    )


def test_columns_are_mapped_using_each_files_header(spark, tmp_path):
    folder = write_files(
        tmp_path / "minutes",
        plain="game_id,player_id,sec\n1,2,3.5\n\n004,5.0,NA\n6\n",
        shuffled='\ufeffSEC,note,"PLAYER_ID",GAME_ID,sec\r\n7,"a,b",8,9,99,surplus\r\n',
        partial="player_id\n10\n",
        only_header="sec,game_id\n",
        empty="",
    )
    assert collect_sorted(read_csv(spark, folder, schemas.FEEDS["minutes"])) == [
        (None, 10, None),
        (1, 2, 3.5),
        (4, 5, None),
        (6, None, None),
        (9, 8, 7.0),
    ]


def test_unrecognized_header_yields_null_columns(spark, tmp_path):
    folder = write_files(
        tmp_path / "minutes", known="\ngame_id,sec\n1,2\n", foreign="a,b\n3,4\n"
    )
    actual_df = read_csv(spark, folder, schemas.FEEDS["minutes"])
    assert collect_sorted(actual_df) == [(None, None, None), (1, None, 2.0)]


def test_header_applies_to_all_partitions_of_split_file(spark, tmp_path):
    lines = "".join(f"{n},{n + 1}\n" for n in range(500))
    folder = write_files(
        tmp_path / "minutes",
        a=f"game_id,player_id\n{lines}",
        b=f"player_id,game_id\n{lines}",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = collect_sorted(
            read_csv(spark, folder, schemas.FEEDS["minutes"]), "game_id", "player_id"
        )
    assert actual == sorted(
        pair for n in range(500) for pair in ((n, n + 1), (n + 1, n))
    )


def test_preserves_newlines_in_quoted_fields(spark, tmp_path):
    folder = write_files(
        tmp_path / "events",
        a='eventnum,homedescription\r\n1,"Doe\n(Off:1 Def:0)"\r\n2,plain\r\n',
        b='homedescription,eventnum\n"""two""\nlines",3\n',
    )
    actual_df = read_csv(spark, folder, schemas.FEEDS["events"])
    assert collect_sorted(actual_df, "eventnum", "homedescription") == [
        (1, "Doe\n(Off:1 Def:0)"),
        (2, "plain"),
        (3, '"two"\nlines'),
    ]


def test_reads_headers_from_special_character_paths_and_gzip_without_spark_job(
    spark, tmp_path
):
    folder = write_files(tmp_path / "odd name", **{"50% é+": "game_id,sec\n1,2\n"})
    Path(folder, "packed.csv.gz").write_bytes(gzip.compress(b"sec,game_id\n3,4\n"))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = get_job_ids()
    actual_df = read_csv(spark, folder, schemas.FEEDS["minutes"])
    assert get_job_ids() == job_ids_before
    assert collect_sorted(actual_df, "game_id", "sec") == [(1, 2), (4, 3)]


def test_report_is_written_atomically_as_single_sorted_file(spark, tmp_path):
    path = tmp_path / "report.csv"
    df = spark.range(3, numPartitions=3).select(
        "id", nullif("id", lit(1)).alias("value")
    )
    write_delimited(df.limit(0), str(path), ["id"])
    assert path.read_text() == "id value\n"
    write_delimited(df, str(path), [desc("id")])
    with pytest.raises(PySparkException, match="stopped"):
        write_delimited(df.filter(raise_error("stopped").isNull()), str(path), ["id"])
    assert path.read_text() == "id value\n2 2\n1 \n0 0\n"
    assert list_visible_files(tmp_path) == ["report.csv"]


def make_raw_file_row(file_id, file_name, *lines, second=0):
    body = "\n".join(["game_id,player_id,sec", *lines])
    return {
        "file_id": file_id,
        "feed": "minutes",
        "file_name": file_name,
        "body": body,
        "received_at": after_tip_off(second),
    }


def test_newer_file_version_replaces_rows_and_stale_version_is_ignored(spark, tmp_path):
    def load(*files):
        return collect_sorted(
            FeedTable(spark, str(tmp_path), "minutes").load(
                table(spark, "csv_files", files)
            ),
            "file_id",
            "sec",
        )

    initial_files = [
        make_raw_file_row(1, "a", "1,7,10", "1,8,11"),
        make_raw_file_row(2, "b", "2,7,20"),
        make_raw_file_row(3, "c", "3,7,30"),
    ]
    assert (
        load(*initial_files)
        == load(*initial_files)
        == [(1, 10), (1, 11), (2, 20), (3, 30)]
    )
    updated_files = [
        make_raw_file_row(4, "a", "1,7,12", second=9),
        make_raw_file_row(5, "b", second=9),
        make_raw_file_row(6, "c", second=9) | {"body": None},
    ]
    assert load(*updated_files) == [(3, 30), (4, 12)]
    assert load(*initial_files, make_raw_file_row(7, "a", "1,7,13", second=5)) == [
        (3, 30),
        (4, 12),
    ]


def test_failed_load_commits_no_rows(spark, tmp_path, monkeypatch):
    feed_table = FeedTable(spark, str(tmp_path), "minutes")
    with failing_once(monkeypatch, Location, "touch"):
        feed_table.load(
            table(spark, "csv_files", [make_raw_file_row(1, "a", "1,7,10")])
        )
    assert feed_table.read().isEmpty()
    loaded_df = feed_table.load(
        table(spark, "csv_files", [make_raw_file_row(2, "b", "2,7,20")])
    )
    assert collect_sorted(loaded_df, "file_id") == [(2,)]


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    audit_files(
        table(
            spark,
            "csv_files",
            [make_raw_file_row(1, "a", "1,7,10", "", "1,7", "x,7,NaN,1")],
        ),
        str(tmp_path),
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted(quarantine_df, "file_name", "line_no", "line", "reason") == [
        ("a", 4, "1,7", "wrong number of fields"),
        ("a", 5, "x,7,NaN,1", "wrong number of fields; bad number in game_id, sec"),
    ]


def test_reports_from_deliveries_recover_after_failure(
    spark, messy_season, tmp_path, monkeypatch
):
    load_queries = {
        "moments": "load_moment_files",
        "play_by_play": "load_event_files",
        "minutes_played": "load_minutes_files",
    }
    for table_name, query_name in load_queries.items():
        numbered_sql = f"""
            SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS frame_seq
            FROM ({build_statement(query_name)}) WHERE game_id IS NOT NULL
        """
        pq.write_table(
            run_sql(messy_season, numbered_sql), tmp_path / f"{table_name}.parquet"
        )
    files_df = read_table(spark, messy_season, "csv_files")
    output_dir = tmp_path / "out"

    with failing_once(monkeypatch, Location, "move_onto", call_no=2):
        reports.run_reports_from_deliveries(files_df, str(output_dir))
    assert [path.name for path in output_dir.glob("**/*.csv")] == [
        "distance_per_player.csv"
    ]

    combined_reports_df = reports.run_reports_from_deliveries(files_df, str(output_dir))
    assert_same_rows(
        combined_reports_df, run_sql(tmp_path, build_statement("lined_up_reports"))
    )
    assert len(list(output_dir.glob("**/*.csv"))) == 3
