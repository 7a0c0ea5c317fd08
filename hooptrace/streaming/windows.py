"""Streaming tables aggregated over event-time windows on ``captured_at``.

Each batch is reduced to partial aggregates per window, which are merged with the stored ones. Late
rows therefore count towards their event-time window, and no input history is retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hooptrace.analytics.quality import arrival_delay_seconds, row_quality_checks
from hooptrace.functions.geometry import basket_distance
from hooptrace.functions.units import metre_columns
from hooptrace.jobs.incremental import MergedTable
from hooptrace.operators.tracks import filter_players, is_ball


class FeedHealth(MergedTable):
    """Missing values and arrival delays in the tracking feed, per game and minute."""

    name = "feed_health"
    feeds = {
        "moments": (
            "game_id",
            "player_id",
            "x_loc",
            "y_loc",
            "shot_clock",
            "captured_at",
            "received_at",
        )
    }
    columns = """
        game_id bigint, window_start timestamp, n_rows bigint, ball_rows bigint, no_position bigint,
        no_shot_clock bigint, late_rows bigint, max_delay_sec double
    """
    unit = ("window_start",)
    games_per_partition = 1024
    faults = ("no_position", "no_shot_clock", "late_rows")

    def condense(self, df: DataFrame) -> DataFrame:
        quality_checks = row_quality_checks()
        return df.groupBy(
            "game_id",
            F.window("captured_at", "1 minute")["start"].alias("window_start"),
        ).agg(
            count("*").alias("n_rows"),
            count_if(is_ball()).alias("ball_rows"),
            *(count_if(quality_checks[name]).alias(name) for name in self.faults),
            F.max(arrival_delay_seconds()).alias("max_delay_sec"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("game_id", "window_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "ball_rows", *self.faults)
            ),
            F.max("max_delay_sec").alias("max_delay_sec"),
        )


class TeamPosition(MergedTable):
    """Mean position and basket distance per team, in 10-second windows sliding every 5 seconds."""

    name = "team_position"
    feeds = {
        "moments": ("game_id", "team_id", "player_id", "x_loc", "y_loc", "captured_at")
    }
    columns = """
        game_id bigint, team_id bigint, window_start timestamp, n_rows bigint, sum_x_m double,
        sum_y_m double, sum_basket_m double
    """
    unit = ("window_start",)
    games_per_partition = 64
    measures = ("x_m", "y_m", "basket_m")

    def condense(self, df: DataFrame) -> DataFrame:
        window = F.window("captured_at", "10 seconds", "5 seconds")
        return (
            filter_players(df)
            .dropna(subset=["team_id", "x_loc", "y_loc"])
            .select("*", *metre_columns())
            .withColumn("basket_m", basket_distance())
            .groupBy("game_id", "team_id", window["start"].alias("window_start"))
            .agg(
                count("*").alias("n_rows"),
                *(F.sum(name).alias(f"sum_{name}") for name in self.measures),
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sum_cols = ["n_rows", *(f"sum_{name}" for name in self.measures)]
        by_window = df.groupBy("game_id", "team_id", "window_start")
        return by_window.agg(*(F.sum(name).alias(name) for name in sum_cols))

    def read(self) -> DataFrame:
        n_rows = col("n_rows")
        means = [
            (col(f"sum_{name}") / n_rows).alias(f"mean_{name}")
            for name in self.measures
        ]
        return (
            super().read().select("game_id", "team_id", "window_start", n_rows, *means)
        )
