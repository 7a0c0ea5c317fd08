"""Player distance travelled, per game and per 12 minutes played."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, try_divide

from hooptrace import court
from hooptrace.functions.units import normalize_per_period, seconds_to_minutes
from hooptrace.operators.statistics import bootstrap_mean
from hooptrace.operators.tracks import transform_live_tracks, live_steps

PLAYER_GAME_KEY = ["game_id", "player_id"]


def compute_game_distance(
    moments: DataFrame, keys: Sequence[str] = tuple(PLAYER_GAME_KEY)
) -> DataFrame:
    """Aggregate tracking row counts and metres by ``keys``, which must group whole tracks.

    Raw tracks are not cleaned: a position jump across time on the bench counts as distance.
    """
    return (
        transform_live_tracks(moments, live_steps)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("step_m").alias("metres"))
    )


def join_minutes_played(distances: DataFrame, minutes: DataFrame) -> DataFrame:
    """Join ``metres`` to every playing time record for the same game and player."""
    return distances.select(*PLAYER_GAME_KEY, "metres").join(
        minutes.select(*PLAYER_GAME_KEY, "sec"), PLAYER_GAME_KEY
    )


def with_distance_rates(distances: DataFrame, minutes: DataFrame) -> DataFrame:
    """Add ``rate`` (metres per 12 minutes) per playing time record; null if no time was played."""
    rate = normalize_per_period("metres", seconds_to_minutes("sec"))
    return join_minutes_played(distances, minutes).withColumn("rate", rate)


def compute_game_rates(moments: DataFrame, minutes: DataFrame) -> DataFrame:
    """Compute each player's distance and ``rate`` in each game."""
    return with_distance_rates(compute_game_distance(moments), minutes)


def compute_season_average(rates: DataFrame) -> DataFrame:
    """Compute each player's mean rate, truncated to whole metres and unweighted by playing time."""
    return rates.groupBy("player_id").agg(
        avg("rate").try_cast("long").alias("distance")
    )


def compute_distance_per_player(moments: DataFrame, minutes: DataFrame) -> DataFrame:
    """Build the season distance report: each player's metres per 12 minutes played."""
    return compute_season_average(compute_game_rates(moments, minutes))


def get_latest_reported_minutes(minutes: DataFrame) -> DataFrame:
    """Return the record count (``statements``) and latest ``sec`` per game and player.

    Ties on ``received_at`` are broken by the highest ``sec``.
    """
    return minutes.groupBy(PLAYER_GAME_KEY).agg(
        count("*").alias("statements"),
        F.max(struct("received_at", "sec"))["sec"].alias("sec"),
    )


def build_game_distance_table(moments: DataFrame, minutes: DataFrame) -> DataFrame:
    """Left-join each tracked player's game distance to their latest reported playing time."""
    return (
        compute_game_distance(moments)
        .join(get_latest_reported_minutes(minutes), PLAYER_GAME_KEY, "left")
        .select(
            *PLAYER_GAME_KEY,
            "metres",
            coalesce("statements", lit(0)).alias("minutes_rows"),
            "sec",
            normalize_per_period("metres", "sec", court.QUARTER_SECONDS).alias(
                "metres_per_12"
            ),
        )
    )


def compute_clean_distance_per_player(moves: DataFrame, report: DataFrame) -> DataFrame:
    """Compute metres per 12 tracked minutes from valid moves only and compare with ``report``.

    ``inflation`` is the factor by which jumps, gaps and short games inflate the reported distance.
    """
    totals = (
        moves.groupBy(PLAYER_GAME_KEY)
        .agg(count("*").alias("moves"), F.sum("move_m").alias("metres"))
        .groupBy("player_id")
        .agg(
            count("*").alias("n_games"),
            (F.sum("moves") / court.FRAMES_PER_SECOND).alias("seconds"),
            F.sum("metres").alias("metres"),
        )
    )
    metres_per_quarter = normalize_per_period(
        "metres", "seconds", court.QUARTER_SECONDS
    )
    return (
        totals.withColumn("metres_per_12", metres_per_quarter)
        .join(
            report.withColumnRenamed("distance", "reported_distance"),
            "player_id",
            "left",
        )
        .withColumn("inflation", try_divide("reported_distance", "metres_per_12"))
    )


def bootstrap_distance_confidence_intervals(rates: DataFrame) -> DataFrame:
    """Bootstrap a 90% confidence interval for each player's mean of :func:`compute_game_rates`."""
    return bootstrap_mean(
        rates.filter(col("rate").isNotNull()),
        keys=["player_id"],
        value="rate",
        identity=["game_id", "sec"],
        levels={"low_rate": 0.05, "high_rate": 0.95},
    ).withColumnsRenamed({"size": "rates", "mean": "mean_rate"})
