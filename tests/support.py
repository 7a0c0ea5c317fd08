"""Test data builders and helpers for comparing results."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from hooptrace import court
from hooptrace.operators.tracking import Tracking
from hooptrace.sources import schemas

TIP_OFF = datetime(2024, 10, 31, 23, 59, tzinfo=UTC)
BALL_ID = court.BALL_ID


def after_tip_off(seconds):
    """Return the timestamp the given number of seconds after tip-off."""
    return TIP_OFF + timedelta(seconds=seconds)


def metres_to_feet(metres):
    return metres / court.METRES_PER_FOOT


def make_moment(frame, player=7, x=0.0, y=0.0, **overrides):
    """Build a tracking row, in feet, with a running game clock. Player IDs >= 100 are visitors."""
    return {
        "game_id": 1,
        "event_id": 1,
        "quarter": 1,
        "frame_seq": frame,
        "team_id": BALL_ID if player == BALL_ID else 1 + ((player or 0) >= 100),
        "player_id": player,
        "x_loc": x,
        "y_loc": y,
        "radius": 3.0 if player == BALL_ID else 0.0,
        "game_clock": 720 - frame / 25,
        "shot_clock": 10.0,
        "captured_at": after_tip_off(frame / 25),
        "received_at": after_tip_off(30),
    } | overrides


def make_moment_metres(frame, player, x_m, y_m, **overrides):
    """Build a tracking row from a position given in metres."""
    return make_moment(
        frame, player, metres_to_feet(x_m), metres_to_feet(y_m), **overrides
    )


def make_event(event_num, kind, player=7, text=None, **overrides):
    """Build a play-by-play row."""
    return {
        "game_id": 1,
        "eventnum": event_num,
        "eventmsgtype": kind,
        "quarter": 1,
        "pctimestring": "12:00",
        "visitordescription": text,
        "player1_id": player,
        "player1_team_id": 1 + (player >= 100),
        "received_at": after_tip_off(30),
    } | overrides


def minutes(sec, game_id=1, player=7, **overrides):
    """Build a minutes-played row."""
    return {
        "game_id": game_id,
        "player_id": player,
        "sec": sec,
        "received_at": after_tip_off(30),
    } | overrides


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema from row dicts. Missing columns are null."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_tracking(spark, rows):
    return Tracking.from_moments(table(spark, "moments", rows))


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def session_settings(spark, values):
    """Override Spark session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_once(monkeypatch, owner, method, call_no=1):
    """Make call number ``call_no`` to ``owner.method`` fail and expect the ``with`` block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


def _parquet_scan_row_counts(df):
    """Return the total row count of the files behind each Parquet scan in the query plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    scans = re.findall(r"FileScan parquet .* paths\)\[(.*?)\]", plan.getvalue())
    return [
        sum(ds.dataset(path).count_rows() for path in scan.split(", "))
        for scan in scans
    ]


def capture_scan_row_counts(spark, func):
    """Run ``func`` and return the row count of every Parquet scan in the plans it executes."""

    def instrument(action):
        def wrapper(owner, *args, **kwargs):
            row_counts.extend(
                _parquet_scan_row_counts(
                    owner._df if isinstance(owner, DataFrameWriter) else owner
                )
            )
            return action(owner, *args, **kwargs)

        return wrapper

    row_counts = []
    dataframe_cls = type(spark.range(0))
    full_path_settings = {"spark.sql.maxMetadataStringLength": 100_000}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, full_path_settings
    ):
        for owner, name in [
            (dataframe_cls, "collect"),
            (dataframe_cls, "count"),
            (DataFrameWriter, "parquet"),
        ]:
            patch.setattr(owner, name, instrument(getattr(owner, name)))
        func()
    return row_counts


def connect_duckdb(season_dir):
    """Open an in-process DuckDB connection with a season's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(season_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(season_dir, sql):
    """Run a SQL query against a season in DuckDB and return an Arrow table."""
    return pa.table(connect_duckdb(season_dir).sql(sql))


def _stringify_list_columns(arrow_table):
    """Convert list columns, which cannot be sort keys, to strings that include the element type."""
    for index, field in enumerate(arrow_table.schema):
        if pa.types.is_list(field.type):
            strings = [
                f"{field.type.value_type} {value}"
                for value in arrow_table[index].to_pylist()
            ]
            arrow_table = arrow_table.set_column(
                index, field.name, pa.array(strings, pa.string())
            )
    return arrow_table


def _normalize_result(result):
    arrow_table = _stringify_list_columns(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    schema = pa.schema(
        pa.field(
            field.name, pa.int64() if pa.types.is_timestamp(field.type) else field.type
        )
        for field in arrow_table.schema
    )
    pdf = arrow_table.cast(schema).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_columns = [name for name in schema.names if name not in float_columns]
    sorted_index = (
        pdf.round(dict.fromkeys(float_columns, 7))
        .sort_values(exact_columns + float_columns)
        .index
    )
    return (
        [(field.name, str(field.type)) for field in schema],
        pdf.loc[sorted_index].reset_index(drop=True),
        exact_columns,
    )


def assert_same_rows(actual, expected):
    """Assert that two Spark or Arrow results have the same columns, types and rows, ignoring row order."""
    actual_schema, actual_pdf, exact_columns = _normalize_result(actual)
    expected_schema, expected_pdf, _ = _normalize_result(expected)
    assert actual_schema == expected_schema
    assert len(actual_pdf) == len(expected_pdf)
    pd.testing.assert_frame_equal(
        actual_pdf[exact_columns], expected_pdf[exact_columns], check_exact=True
    )
    for name in actual_pdf.columns.difference(exact_columns):
        np.testing.assert_allclose(
            actual_pdf[name], expected_pdf[name], 1e-9, 1e-9, err_msg=name
        )
