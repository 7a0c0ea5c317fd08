"""End-to-end tests for the CLI commands, using synthetic input files."""

import pandas as pd
import pytest

from hooptrace import settings
from hooptrace.cli import main
from tests.messy_season import write_season
from tests.support import BALL_ID, make_moment, session_settings, table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(tmp_path):
    """Write CSV inputs for two players over 30 frames, each in a file with its own column order."""
    for folder in ("moments", "events"):
        (tmp_path / folder).mkdir()
    for player, step in ((10, 0.1), (9, 0.5), (BALL_ID, 0.1)):
        moments_pdf = pd.DataFrame(
            make_moment(n, player, n * step, 25, shot_clock=24 if n == 5 else 9)
            for n in range(30)
        )
        moments_pdf = moments_pdf.drop(
            columns=["frame_seq", "captured_at", "received_at"]
        ).sample(frac=1, axis=1, random_state=abs(player))
        moments_pdf.to_csv(tmp_path / "moments" / f"{player}.csv", index=False)
    (tmp_path / "minutes.csv").write_text(
        "GAME_ID,PLAYER_ID,SEC\n0001,10,6\n0001,9,0\n"
    )
    (tmp_path / "events" / "1.csv").write_text(
        "GAME_ID,EVENTNUM,EVENTMSGTYPE,HOMEDESCRIPTION,PLAYER1_ID\n"
        '001,1,4,"Doe, J. (Off:1 Def:2)",10.0\n'
    )
    return tmp_path


def run_report(folder, *command, **paths):
    options = [
        f"--{option}={folder / name}"
        for option, name in (paths | {"report": "report.csv"}).items()
    ]
    main([*command, *options])
    return (folder / "report.csv").read_text().splitlines()


def test_distance(inputs):
    lines = run_report(inputs, "distance", moments="moments", minutes="minutes.csv")
    assert lines == ["player_ID distance", "9 ", "10 106"]


def test_speed_zones(inputs):
    assert run_report(inputs, "speed-zones", moments="moments") == [
        "player_ID speed_zone number_of_runs total_distance",
        "9 slow 0 0.0",
        "9 normal 0 3.05",
        "9 fast 0 0.0",
        "10 slow 0 0.61",
        "10 normal 0 0.0",
        "10 fast 0 0.0",
    ]


def test_lower_frame_rate_reduces_computed_speed(inputs):
    lines = run_report(inputs, "speed-zones", "--frame-rate=4", moments="moments")
    assert lines[1:3] == ["9 slow 0 3.05", "9 normal 0 0.0"]


def test_rebounds(inputs):
    assert run_report(inputs, "rebounds", moments="moments", events="events") == [
        "player_id nb_offensive_rebounds nb_defensive_rebounds dist_farthest_rebound",
        "10 1 2 1.5",
    ]


def test_lists_queries_and_writes_results(tmp_path, capsys):
    main(["list"])
    assert "court_heatmap: Where on the court" in capsys.readouterr().out
    season_dir = write_season(tmp_path, {"moments": [make_moment(0), make_moment(1)]})
    for name in ("court_heatmap", "live_moves"):
        main(["query", name, "--season", season_dir, "--output", f"{season_dir}/out"])
        assert len(pd.read_parquet(tmp_path / "out" / name)) == 1


def test_query_reads_materialized_positions(spark, tmp_path):
    season_dir = write_season(
        tmp_path, {"moments": [make_moment(0), make_moment(0), make_moment(1)]}
    )
    query_args = [
        "query",
        "live_moves",
        "--season",
        f"{season_dir}/absent",
        "--output",
        f"{season_dir}/out",
    ]
    with session_settings(spark, {settings.STORED_TABLES: f"{season_dir}/tables"}):
        with pytest.raises(FileNotFoundError):
            main(query_args)
        main(
            [
                "refresh",
                "canonical_positions",
                "--season",
                season_dir,
                "--output",
                f"{season_dir}/tables",
            ]
        )
        main(query_args)
    assert len(pd.read_parquet(tmp_path / "out" / "live_moves")) == 1


def test_refresh_and_stream_write_deduplicated_table(spark, tmp_path):
    rows = [make_moment(0), make_moment(0), make_moment(1)]
    season_dir = write_season(tmp_path, {"moments": rows})
    table(spark, "moments", rows).write.parquet(f"{season_dir}/inbox/moments")
    main(
        [
            "refresh",
            "distinct_positions",
            "--season",
            season_dir,
            "--output",
            f"{season_dir}/a",
        ]
    )
    main(
        [
            "stream",
            "distinct_positions",
            "--inbox",
            f"{season_dir}/inbox",
            "--output",
            f"{season_dir}/b",
            "--until-caught-up",
        ]
    )
    for output_dir in ("a", "b"):
        assert (
            len(
                pd.read_parquet(
                    tmp_path / output_dir / "distinct_positions" / "current"
                )
            )
            == 2
        )
