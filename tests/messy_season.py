"""A small synthetic season with every known feed defect, injected at exaggerated rates.

Positions lie on a coarse grid and timestamps repeat, so that every tie-breaker is exercised.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hooptrace.sources import schemas
from tests.support import BALL_ID, after_tip_off, make_event, minutes, make_moment

GAME_IDS = (-3, 1, 2, 70)
FRAMES_PER_CLIP = 40
NUM_CLIPS = 8
PLAYER_IDS = (0, 2, 3, 4, 5, 101, 102, 103, 104, 105)


def _generate_clean_moments(rng, game_id):
    """Yield ``(frame, rows)`` pairs with the ground-truth tracking rows of one game."""
    on_court = list(PLAYER_IDS)
    positions = {
        player: [rng.randrange(4, 90), rng.randrange(4, 46)]
        for player in (*PLAYER_IDS, 6, 106)
    }
    velocities = dict.fromkeys(positions, (0, 0))
    game_clock = 700.0
    shot_clock = 20.0
    ball_handler = 0
    flight_frames = 0
    stoppage_frames = 0
    for frame in range(-50, NUM_CLIPS * FRAMES_PER_CLIP - 50):
        stoppage_frames = (
            max(stoppage_frames - 1, 0) if rng.random() > 0.02 else rng.randrange(2, 20)
        )
        if not stoppage_frames:
            game_clock = game_clock - 0.04
            shot_clock = shot_clock - 0.04
        if rng.random() < 0.06:
            shot_clock = rng.choice([24.0, 24.0, 23.9])
        if rng.random() < 0.08:
            ball_handler = rng.choice(on_court[:7])
            flight_frames = rng.choice([0, 0, 3, 6])
        if rng.random() < 0.02:
            lineup_slot = rng.choice([4, 9])
            on_court[lineup_slot] += 1 if on_court[lineup_slot] % 2 else -1
        quarter = 1 + (frame + 50) // 70
        common_fields = {
            "game_id": game_id,
            "quarter": quarter,
            "game_clock": game_clock,
            "shot_clock": shot_clock,
        }
        rows = []
        for player in on_court:
            if rng.random() < 0.08:
                speed = rng.choice([0, 0.125, 0.5, 1.0])
                velocities[player] = (
                    speed * rng.choice([-1, 0, 1]),
                    speed * rng.choice([-1, 1]),
                )
            positions[player] = [
                coord + delta
                for coord, delta in zip(positions[player], velocities[player])
            ]
            rows.append(make_moment(frame, player, *positions[player], **common_fields))
        height = rng.choice([8.5, 8.5, 8.5, 11.0]) if flight_frames else 3.0
        flight_frames = max(flight_frames - 1, 0)
        x, y = positions[ball_handler]
        yield frame, [
            *rows,
            make_moment(frame, BALL_ID, x + 1, y, radius=height, **common_fields),
        ]


def _inject_nulls(rng, row, nullable_columns, null_rate):
    return row | {name: None for name in nullable_columns if rng.random() < null_rate}


def _generate_messy_moments(rng, game_id):
    nullable_columns = (
        "event_id",
        "quarter",
        "team_id",
        "player_id",
        "x_loc",
        "y_loc",
        "radius",
        "game_clock",
        "shot_clock",
    )
    for frame, rows in _generate_clean_moments(rng, game_id):
        if rng.random() < 0.015 or 100 + game_id % 7 < frame < 112 + 20 * (game_id % 3):
            continue
        clip, offset = divmod(frame + 50, FRAMES_PER_CLIP)
        for event_id in [clip, clip - 1] if offset < 3 and clip % 3 else [clip]:
            for row in rows:
                row = row | {
                    "event_id": event_id,
                    "received_at": after_tip_off(rng.choice([20, 20, 90, 4000]) + clip),
                }
                if rng.random() < 0.004:
                    row["x_loc"] += rng.choice([-120, 9])
                if rng.random() < 0.002:
                    row[rng.choice(["quarter", "team_id", "player_id"])] = -2
                row = _inject_nulls(rng, row, nullable_columns, 0.002)
                yield from [row] * rng.choices([0, 1, 2], [1, 200, 4])[0]
                if rng.random() < 0.01:
                    yield row | {"y_loc": 25.0}
    # Add a heavily duplicated track with a null game clock.
    for frame in range(6):
        num_copies = 15 if frame % 2 else 1
        yield from [
            make_moment(frame, 9, frame / 2, game_id=game_id, game_clock=None)
        ] * num_copies


def _generate_play_by_play(rng, game_id):
    clock_strings = [
        "11:40",
        " 11:38 ",
        "011:35",
        "11:33.4",
        "0:11:05",
        "45",
        "--:--",
        "",
        "11:30",
        "9999999999:01",
    ]
    rebound_totals = {player: [0, 0] for player in PLAYER_IDS}
    for event_num in range(60):
        event_type = (
            (2, 4)[event_num % 2]
            if event_num < NUM_CLIPS
            else rng.choice([1, 2, 2, 3, 4, 4, 4, 5, 6, 13])
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            player = rng.choice((0, 2, 3, 101))
            rebound_totals[player][rng.randrange(2)] += (
                rng.choice([0, 1, 1, 1, 2]) if event_type == 4 else 0
            )
            rebound_text = "Ćirić REBOUND (Off:{} Def:{})".format(
                *rebound_totals[player]
            )
            description = rng.choice(
                [rebound_text] * 6
                + [
                    "",
                    None,
                    rebound_text.lower(),
                    rebound_text[:-7],
                    f"{rebound_text} Off:99",
                ]
            )
            event = make_event(
                event_num,
                event_type,
                player,
                description,
                game_id=game_id,
                quarter=1 + event_num % 4,
                pctimestring=rng.choice(clock_strings),
                homedescription=rng.choice([None, None, "", "Off:99999999999 Def:1"]),
                received_at=after_tip_off(rng.choice([10, 10, 50, 9000])),
            )
            nullable_columns = (
                "eventmsgtype",
                "quarter",
                "pctimestring",
                "player1_id",
                "player1_team_id",
            )
            yield from [_inject_nulls(rng, event, nullable_columns, 0.02)] * rng.choice(
                [1, 1, 1, 2]
            )


def _render_csv(rng, feed, rows):
    columns = schemas.FEEDS[feed].fieldNames()
    header = rng.sample([*columns, "note", columns[-1]], len(columns) + 2)[
        rng.choice([0, 0, 0, 1]) :
    ]
    edge_case_values = [
        "NA",
        "NaN",
        "1..5",
        ".5",
        "5.",
        "1e2",
        "1e99",
        "+3",
        " 4 ",
        "\t4",
        "9" * 20,
        '""',
        '"7"',
        "0x1",
        "2f",
    ]

    def format_field(value):
        if rng.random() < 0.01:
            return rng.choice(edge_case_values)
        if isinstance(value, str):
            return '"' + value.replace("REBOUND", '""REBOUND"", then') + '"'
        if isinstance(value, int) and value >= 0:
            return rng.choice(["{}", "{}", "00{}", "{}.0"]).format(value)
        return "" if value is None else str(value)

    lines = [rng.choice([str.upper, str.lower])(",".join(header))]
    for row in rows:
        fields = [format_field(row.get(name)) for name in header]
        lines.append(
            ",".join(
                rng.choices([fields, fields[:-2], [*fields, "x"], []], [100, 1, 1, 1])[
                    0
                ]
            )
        )
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])


def _files(rng, tables):
    edge_case_files = [
        ("other", "a,b\n1\n1,2"),
        ("minutes", None),
        ("minutes", ""),
        ("events", "GAME_ID\n"),
    ]
    files = [
        {"feed": feed, "file_name": f"odd{n}.csv", "body": body}
        for n, (feed, body) in enumerate(edge_case_files)
    ]
    for feed, table_name in (
        ("moments", "moments"),
        ("events", "play_by_play"),
        ("minutes", "minutes_played"),
    ):
        for game_id in (*GAME_IDS, GAME_IDS[0], GAME_IDS[1]):
            rows = [row for row in tables[table_name] if row["game_id"] == game_id]
            files.append(
                {
                    "feed": feed,
                    "file_name": f"{game_id}.csv",
                    "body": _render_csv(rng, feed, rows),
                }
            )
        files.append(files[-1] | {"body": None})
    return [
        file | {"file_id": n - 5, "received_at": after_tip_off(rng.randrange(2))}
        for n, file in enumerate(files)
    ]


def generate_messy_tables(seed=7):
    """Generate all season tables as lists of row dicts, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "moments": [
            row for game_id in GAME_IDS for row in _generate_messy_moments(rng, game_id)
        ],
        "play_by_play": [
            event
            for game_id in (*GAME_IDS, 5)
            for event in _generate_play_by_play(rng, game_id)
        ],
        "minutes_played": [
            minutes(
                rng.choice([None, 0.0, -5.0, 9.5, 11.0, 60.0]),
                game_id,
                player,
                received_at=after_tip_off(rng.choice([0, 7000])),
            )
            for game_id in (*GAME_IDS, 5)
            for player in (*PLAYER_IDS, 8)
            for _ in range(rng.choice([0, 1, 1, 1, 3]))
        ],
        "games": [
            {
                "game_id": game_id,
                "game_date": date(2024, 10, 1) + timedelta(day_offset),
                "home_team_id": 1,
                "visitor_team_id": 2,
            }
            for game_id, day_offset in ((-3, 0), (1, 6), (2, 28), (5, 28))
        ],
        "players": [
            {
                "player_id": player,
                "player_name": f"Player {player}",
                "listed_role": role,
            }
            for player, role in zip(
                PLAYER_IDS, ["G", "F", "C", None, "g", "G", "F", "unknown"]
            )
        ],
        "teams": [{"team_id": 1, "team_name": "Home", "conference": "Coast"}],
    }
    tables["csv_files"] = _files(rng, tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_season(folder, tables):
    """Write each season table to Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, Path(folder, f"{name}.parquet"))
    return str(folder)
