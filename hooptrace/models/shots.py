"""Models for shot make probability, rebound probability and adjusted player rebounding impact.

``shots`` is the output of ``detect_shot_releases`` and ``misses`` is the output of
``miss_rebound_pairs``. Features come from the release frame only, to prevent data leakage.
"""

import math

import numpy as np
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hooptrace import court
from hooptrace.analytics.events import EVENT_KEY
from hooptrace.functions.columns import clamp, sum_where
from hooptrace.functions.geometry import (
    POSITION,
    distance,
    rotate_180,
    in_far_half,
    position_of,
)
from hooptrace.models.fitting import class_probabilities, is_held_out, sparse_vector
from hooptrace.storage import stage

# Caps on the distance features, in metres. Larger distances carry no additional signal.
_WIDE_OPEN_M = 4.0
_OUT_OF_PLAY_M = 12.0

_MIN_PROBABILITY = 1e-6

# Pseudocount added to actual and expected rebounds to smooth small samples.
_PRIOR_REBOUNDS = 2.0


def shot_make_model(shots: DataFrame) -> DataFrame:
    """Predict each shot's make probability from its basket and nearest-defender distances.

    Falls back to 0.5 unless the training set contains both makes and misses.
    """
    examples = stage(
        shots.select(
            *EVENT_KEY, "made", is_held_out("game_id"), "basket_m", "defender_m"
        )
    )
    if examples.filter(~col("held_out")).select("made").distinct().count() < 2:
        return examples.select(
            *EVENT_KEY, "made", "held_out", lit(0.5).alias("make_probability")
        )
    features = [
        least("basket_m", lit(_OUT_OF_PLAY_M)),
        least("defender_m", lit(_WIDE_OPEN_M)),
    ]
    probability = clamp(col("probabilities")[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return class_probabilities(examples, features, col("made"), classes=2).select(
        *EVENT_KEY, "made", "held_out", probability.alias("make_probability")
    )


def _with_rebounding_record(examples: DataFrame) -> DataFrame:
    """Add ``record``, the smoothed log ratio of a player's actual to expected rebounds.

    Expected rebounds assume an even share per player. Only training games are used, and the row's
    own game is excluded to prevent target leakage.
    """
    is_training = ~col("held_out")
    per_game = examples.groupBy("player_id", "game_id").agg(
        count_if(is_training & col("got_rebound")).alias("won"),
        sum_where(is_training, "even_share").alias("due"),
    )
    player_totals = per_game.groupBy("player_id").agg(
        F.sum("won").alias("all_won"), F.sum("due").alias("all_due")
    )
    actual, expected = (
        col(f"all_{name}") - col(name) + _PRIOR_REBOUNDS for name in ("won", "due")
    )
    records = per_game.join(player_totals, "player_id").select(
        "player_id", "game_id", log(actual / expected).alias("record")
    )
    return examples.join(records, ["player_id", "game_id"])


def rebounder_model(misses: DataFrame, shots: DataFrame) -> DataFrame:
    """Predict each player's probability of rebounding a miss from the positions at release.

    The features are distance to the rim, whether the player is on offence, and their rebounding
    record in other games. The predicted odds are normalized to sum to 1 per miss.
    """
    half_court_position = rotate_180(position_of("player"), in_far_half(POSITION))
    basket_distance = distance(half_court_position, court.BASKETS_M[0])
    examples = stage(
        shots.join(misses, EVENT_KEY)
        .filter(array_contains("players.player_id", col("rebounder_id")))
        .withColumn("player", explode("players"))
        .select(
            *EVENT_KEY,
            "player.player_id",
            (col("player.player_id") == col("rebounder_id")).alias("got_rebound"),
            is_held_out("game_id"),
            least(basket_distance, lit(_OUT_OF_PLAY_M)).alias("rim_m"),
            (col("player.team_id") == col("team_id")).alias("attacks"),
            (1 / size("players")).alias("even_share"),
        )
    )
    examples = stage(_with_rebounding_record(examples))
    features = ["rim_m", "attacks", "record"]
    probability = clamp(col("probabilities")[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    return (
        class_probabilities(examples, features, col("got_rebound"), classes=2)
        .withColumn("odds", probability / (1 - probability))
        .withColumn(
            "probability",
            col("odds") / F.sum("odds").over(Window.partitionBy(EVENT_KEY)),
        )
        .select(*EVENT_KEY, "player_id", "got_rebound", "held_out", "probability")
    )


def adjusted_rebound_impact(
    misses: DataFrame, shots: DataFrame, penalty: float = 20.0
) -> DataFrame:
    """Estimate each player's effect on team rebounding, controlling for the others on court.

    Fits a single league-wide ridge regression that models the offensive rebound indicator as the
    league rate plus the attackers' effects minus the defenders'. An index of 100 is average.
    """
    side = when(col("player.team_id") == col("team_id"), 1.0).otherwise(-1.0)
    appearances = stage(
        shots.join(misses.filter(col("kind").isin("offensive", "defensive")), EVENT_KEY)
        .withColumn("player", explode("players"))
        .select(
            *EVENT_KEY,
            (col("kind") == "offensive").cast("double").alias("kept"),
            "player.player_id",
            side.alias("side"),
        )
    )
    num_misses, league_rate = (
        appearances.select(*EVENT_KEY, "kept")
        .distinct()
        .agg(count("*"), avg("kept"))
        .first()
    )
    effect = lit(0.0)
    if num_misses and 0 < league_rate < 1:
        indexer = StringIndexer(inputCol="player_id", outputCol="slot").fit(appearances)
        appearances = indexer.transform(appearances).withColumn(
            "slot", col("slot").cast("int")
        )
        effects = _ridge_effects(
            appearances, len(indexer.labelsArray[0]), num_misses, league_rate, penalty
        )
        effect = lit(effects)[col("slot")]
    return appearances.groupBy("player_id").agg(
        count("*").alias("misses"), (100 * (1 + F.max(effect))).alias("rebound_index")
    )


def _ridge_effects(
    appearances: DataFrame,
    num_players: int,
    num_misses: int,
    league_rate: float,
    penalty: float,
) -> np.ndarray:
    """Fit a ridge regression with L2 weight ``penalty`` and return the coefficients by ``slot``.

    Each miss is duplicated with its features and label negated. This leaves the solution unchanged,
    but stops MLlib from treating a player who is always on the same side as a constant feature and
    ignoring them.
    """
    sign = col("sign")
    lineup = sort_array(collect_list(struct("slot", "side")))
    feature_values = transform("lineup.side", lambda side: side * sign)
    observations = (
        appearances.groupBy(*EVENT_KEY, "kept")
        .agg(lineup.alias("lineup"))
        .withColumn("sign", explode(lit([1.0, -1.0])))
        .select(
            sparse_vector(num_players, col("lineup.slot"), feature_values).alias(
                "features"
            ),
            (sign * (col("kept") - league_rate)).alias("label"),
        )
    )
    # MLlib averages the squared error and divides the penalty by the label's standard deviation.
    reg_param = penalty * math.sqrt(league_rate * (1 - league_rate)) / num_misses
    ridge = LinearRegression(
        regParam=reg_param,
        fitIntercept=False,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    )
    return ridge.fit(observations).coefficients.toArray()
