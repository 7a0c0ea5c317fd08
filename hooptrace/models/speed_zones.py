"""Speed zones learned from the data for each playing role.

One-dimensional k-means with three clusters reduces to choosing two split points. Spark aggregates
each role's speeds into a fine-grained histogram, which is searched exhaustively for the best splits.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    element_at,
    floor,
    lit,
    try_divide,
)

from hooptrace.functions.zones import classify_speed_zone
from hooptrace.storage import stage

_BINS = 2048


def best_three_centres(counts: np.ndarray, totals: np.ndarray) -> list[float]:
    """Return the centroids of the three contiguous bin ranges that minimize the squared error."""
    cum_counts = np.r_[0, np.cumsum(counts)]
    cum_totals = np.r_[0, np.cumsum(totals)]
    num_bins = len(counts)

    def segment_gain(start: int | np.ndarray, stop: int | np.ndarray) -> np.ndarray:
        return (cum_totals[stop] - cum_totals[start]) ** 2 / (
            cum_counts[stop] - cum_counts[start]
        )

    def find_best_split(low: int) -> tuple[float, int, int]:
        highs = np.arange(low + 1, num_bins)
        gains = (
            segment_gain(0, low)
            + segment_gain(low, highs)
            + segment_gain(highs, num_bins)
        )
        return gains.max(), low, highs[gains.argmax()]

    _, low, high = max(find_best_split(low) for low in range(1, num_bins - 1))
    boundaries = [0, low, high, num_bins]
    return (np.diff(cum_totals[boundaries]) / np.diff(cum_counts[boundaries])).tolist()


def learned_speed_zones(frames: DataFrame, players: DataFrame) -> DataFrame:
    """Cluster ``smoothed_speed`` into three zones per role, with centroids and lower bounds.

    Players without a listed role are grouped under ``unknown``. Roles with fewer than three
    distinct speeds are omitted.
    """
    speed = col("smoothed_speed")
    speeds = stage(
        frames.join(players, "player_id", "left")
        .fillna("unknown", "listed_role")
        .select("listed_role", speed)
    )
    # All rows share a few roles, so broadcast the per-role tables to avoid skewed joins.
    speed_ranges = stage(
        speeds.groupBy("listed_role").agg(
            F.min(speed).alias("low"), F.max(speed).alias("high")
        )
    )
    # The minimum and maximum each get their own bin, and no bin crosses a fixed zone threshold.
    bin_no = floor(try_divide(speed - col("low"), col("high") - col("low")) * _BINS)
    histogram = (
        speeds.join(broadcast(speed_ranges), "listed_role")
        .groupBy("listed_role", bin_no, speed == col("low"), classify_speed_zone(speed))
        .agg(
            F.min(speed).alias("start"),
            count("*").alias("count"),
            F.sum(speed).alias("total"),
        )
        .select("listed_role", "start", "count", "total")
    )

    def fit_centroids(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("start")
        rows = (
            []
            if len(bins) < 3
            else [(*key, best_three_centres(bins["count"], bins["total"]))]
        )
        return pd.DataFrame(rows, columns=["listed_role", "centres"])

    role_centroids = stage(
        histogram.groupBy("listed_role").applyInPandas(
            fit_centroids, "listed_role string, centres array<double>"
        )
    )
    centres = col("centres")
    thresholds = array(
        lit(0.0), (centres[0] + centres[1]) / 2, (centres[1] + centres[2]) / 2
    )
    zone_no = (
        1 + (speed > thresholds[1]).cast("int") + (speed > thresholds[2]).cast("int")
    )
    return (
        speeds.join(broadcast(role_centroids), "listed_role")
        .groupBy(
            "listed_role",
            zone_no.alias("zone_no"),
            element_at(centres, zone_no).alias("centre_speed"),
            element_at(thresholds, zone_no).alias("from_speed"),
        )
        .agg(count("*").alias("frames"))
    )
