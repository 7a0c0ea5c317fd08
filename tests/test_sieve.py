"""Compare Bloom filter matching with plain semi and anti joins."""

import pytest

from hooptrace import settings
from hooptrace.operators import sieve
from tests.support import session_settings, collect_sorted

KEYS = ["game", "number"]


@pytest.fixture(params=[1, 10_000], ids=["long list", "short list"])
def listed_keys(request, spark):
    with session_settings(spark, {settings.LISTED_KEYS.key: request.param}):
        yield


@pytest.mark.usefixtures("listed_keys")
@pytest.mark.parametrize("word_bits", [1, 20])
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = spark.range(2000).selectExpr(
        "id % 5 - 2 AS game", "nullif(id % 333, 0) AS number"
    )
    keys_df = df.filter("coalesce(number, 0) % 9 = 0").selectExpr("int(game)", "number")
    assert collect_sorted(sieve.matching(df, keys_df, KEYS)) == collect_sorted(
        df.join(keys_df, KEYS, "semi")
    )
    assert collect_sorted(sieve.anti_join(df, keys_df, KEYS)) == collect_sorted(
        df.join(keys_df, KEYS, "anti")
    )


def test_bloom_prefilter_has_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id div 500 AS game", "id % 500 AS number")
    assert (
        20_000
        <= sieve.bloom_prefilter(df, df.filter("number < 50"), KEYS).count()
        < 20_200
    )
    assert sieve.bloom_prefilter(df, df.limit(0), KEYS).isEmpty()


def test_false_positive_rate_stays_low_at_twelve_keys_per_word(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_BITS", 10)
    df = spark.range(120_000).selectExpr("id div 500 AS game", "id % 500 AS number")
    keys_df = df.filter("number < 50")
    unmatched_df = df.filter("number >= 50")
    assert (
        sieve.bloom_prefilter(unmatched_df, keys_df, KEYS).count()
        < unmatched_df.count() / 100
    )
