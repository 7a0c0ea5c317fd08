"""Edge-case tests for column functions."""

import pytest
from pyspark.sql.functions import array, col
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructType

from hooptrace.functions import text
from hooptrace.functions.columns import floor_to
from hooptrace.functions.geometry import basket_distance, convex_hull_area
from hooptrace.functions.zones import classify_speed_zone
from hooptrace.sources.csv_folder import cast_schema


def assert_maps(spark, input_type, column_func, expected):
    """Assert that ``column_func`` maps each key of ``expected`` to its value."""
    df = spark.createDataFrame([(value,) for value in expected], f"value {input_type}")
    assert dict(df.select("value", column_func(col("value"))).collect()) == expected


NUMERIC_PARSE_CASES = {
    IntegerType(): {
        "007": 7,
        "7.9": 7,
        " -7.9 ": -7,
        "+1": 1,
        "2147483648": None,
        "1e2": None,
        "7\n": None,
    },
    LongType(): {
        "0021500548": 21500548,
        "9007199254740993.0": 9007199254740993,
        "9" * 19: None,
        "1.2.3": None,
    },
    FloatType(): {
        " 1.5 ": 1.5,
        "-25E-2": -0.25,
        "1e39": None,
        "-" + "9" * 40: None,
        "2f": None,
        "\t2": None,
    },
}


@pytest.mark.parametrize("kind", NUMERIC_PARSE_CASES, ids=str)
def test_numeric_parsing_is_strict(spark, kind):
    invalid_cases = dict.fromkeys(
        [None, "", " ", "NA", "NaN", "Infinity", "1..5", ".5", "5.", "1,5", "٣"]
    )
    expected = NUMERIC_PARSE_CASES[kind] | invalid_cases
    assert_maps(spark, "string", lambda value: text.parse_as(value, kind), expected)
    df = spark.createDataFrame(
        [(value, value) for value in expected], "raw string, typed string"
    )
    assert dict(cast_schema(df, StructType().add("typed", kind)).collect()) == expected


def test_strings_are_preserved_unless_empty(spark):
    expected = {" NA ": " NA ", "Ćirić": "Ćirić", "": None}
    assert_maps(
        spark, "string", lambda value: text.parse_as(value, StringType()), expected
    )


def test_fields_are_split_and_unquoted(spark):
    long_note = 'a "b", ' * 20_000
    escaped_note = long_note.replace('"', '""')
    expected = {
        "a,,b,": ["a", "", "b", ""],
        ',"a,b","say ""hi""",""': ["", "a,b", 'say "hi"', ""],
        '"""",x': ['"', "x"],
        f'1,"{escaped_note}",2': ["1", long_note, "2"],
    }
    assert_maps(spark, "string", text.split_fields, expected)


def test_clock_to_seconds(spark):
    expected = {
        "11:05": 665,
        " 11:05 ": 665,
        "011:05.9": 665,
        "0:11:05": 5,
        "45": 2745,
        "-1:30": -30,
    }
    invalid_cases = dict.fromkeys([None, "", ":", "--:--", "11:", "3000000000:00"])
    assert_maps(
        spark,
        "string",
        text.clock_to_seconds,
        expected | invalid_cases | {"2000000000:01": 120000000001},
    )


def test_parse_rebound_counters(spark):
    expected = {
        "A REBOUND (Off:1 Def:02) Off:9": [1, 2],
        "Off:x Off:3": [3, None],
        "(off:1 def:2)": [None, None],
        "Off:2147483648 Def:0": [None, 0],
    }
    assert_maps(
        spark,
        "string",
        lambda value: array(*text.parse_rebound_counters(value)),
        expected,
    )


def test_speed_zone_lower_bounds_are_inclusive(spark):
    expected = {
        0.0: "slow",
        1.999: "slow",
        2.0: "normal",
        7.999: "normal",
        8.0: "fast",
        None: None,
    }
    assert_maps(spark, "double", classify_speed_zone, expected)


def test_floor_to_is_exact_for_negative_and_large_numbers(spark):
    expected = {-1: -8, 0: 0, 15: 8, 2**62 + 9: 2**62 + 8}
    assert_maps(spark, "long", lambda value: floor_to(value, 8), expected)


def test_basket_distance_uses_nearest_basket(spark):
    expected = {3.65: pytest.approx(2), 24.0: pytest.approx(3), None: 0}
    assert_maps(spark, "double", lambda x: basket_distance((x, 7.62)), expected)


@pytest.mark.parametrize(
    ("points", "area"),
    [
        pytest.param([(0, 0), (0, 2), (1, 1), (2, 0), (2, 2)], 4, id="one inside"),
        pytest.param([(0, 0), (0, 2), (1, 3), (2, 0), (2, 2)], 5, id="all on the hull"),
        pytest.param([(0, 0), (0, 0), (0, 3), (4, 0), (4, 0)], 6, id="repeated"),
        pytest.param([(n, 2 * n) for n in range(5)], 0, id="on a line"),
    ],
)
def test_convex_hull_area(spark, points, area):
    assert spark.range(1).select(convex_hull_area(points)).first()[0] == area
