"""Player clustering and role classification based on movement profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    stddev_pop,
    struct,
)

from hooptrace import court
from hooptrace.functions.geometry import basket_distance
from hooptrace.models.fitting import class_probabilities, is_held_out, k_means
from hooptrace.storage import stage

ROLES = ("C", "F", "G")

_MOVEMENT_FEATURES = ("mean_speed", "fast_share", "mean_basket_m", "mean_wide_m")

# Basket distance thresholds in metres: near the rim, and near the three-point line.
_INSIDE_M = 3.0
_OUTSIDE_M = 6.5


def movement_profiles(moves: DataFrame, min_moves: int = 250) -> DataFrame:
    """Aggregate speed and position features for players with at least ``min_moves`` live moves."""

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("double"))

    return (
        moves.withColumn("basket_m", basket_distance())
        .groupBy("player_id")
        .agg(
            count("*").alias("moves"),
            avg("speed").alias("mean_speed"),
            fraction_where(col("speed") >= court.ZONE_BOUNDS[-1]).alias("fast_share"),
            avg("basket_m").alias("mean_basket_m"),
            avg(F.abs(col("y_m") - court.CENTRE_M[1])).alias("mean_wide_m"),
            fraction_where(col("basket_m") < _INSIDE_M).alias("inside_share"),
            fraction_where(col("basket_m") > _OUTSIDE_M).alias("outside_share"),
        )
        .filter(col("moves") >= min_moves)
    )


def player_movement_clusters(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster players by speed, sprinting and position, numbering clusters by lowest player id."""
    profiles = stage(profiles.select("player_id", *_MOVEMENT_FEATURES))
    stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _MOVEMENT_FEATURES)
    ).first()
    # A standard deviation this far below the mean is floating-point noise in a constant feature.
    z_scores = [
        (
            (col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * abs(mean)
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(_MOVEMENT_FEATURES, stats)
    ]
    vectors = profiles.withColumn("point", array(*z_scores))
    clustered_df = k_means(vectors, ["player_id"], num_clusters)
    sorted_clusters = (
        clustered_df.groupBy("cluster")
        .agg(F.min("player_id").alias("first"))
        .orderBy("first")
    )
    order = lit([row.cluster for row in sorted_clusters.take(num_clusters)]).cast(
        "array<int>"
    )
    cluster_no = array_position(order, col("cluster")).cast("int")
    return clustered_df.select(
        "player_id", *_MOVEMENT_FEATURES, cluster_no.alias("cluster_no")
    )


def player_role_model(profiles: DataFrame, players: DataFrame) -> DataFrame:
    """Predict each player's role from movement features alone, using listed roles as labels."""
    role = col("listed_role")
    roles = lit(list(ROLES))
    known_roles = players.filter(role.isin(*ROLES)).select("player_id", "listed_role")
    examples = stage(
        profiles.join(known_roles, "player_id", "left").select(
            "*", is_held_out("player_id")
        )
    )
    features = [*_MOVEMENT_FEATURES, "inside_share", "outside_share"]
    argmax_pos = array_position("probabilities", array_max("probabilities")).cast("int")
    label = array_position(roles, role) - 1
    return class_probabilities(examples, features, label, len(ROLES)).select(
        "player_id",
        "listed_role",
        "held_out",
        get(roles, argmax_pos - 1).alias("predicted_role"),
    )
