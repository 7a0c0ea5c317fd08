"""What the models share: the held-out split, and distributed fitting on named feature columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    lit,
    sqrt,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from hooptrace.functions.columns import Operand, sum_columns, array_sum, to_column


def is_held_out(key: str) -> Column:
    """Whether a row is kept out of training, so that a model can be measured: every third id."""
    return (F.col(key) % 3 == 0).alias("held_out")


def dense_vector(features: Sequence[Operand]) -> Column:
    """Several numbers as an MLlib vector."""
    return array_to_vector(
        array(*(to_column(feature).cast("double") for feature in features))
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Ascending ``indices`` and their ``values`` as a sparse MLlib vector.

    There is no built-in function for this, and going through the vector's JSON form keeps the rows
    out of Python.
    """
    parts = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(part.alias(name) for name, part in parts.items())).alias("vector")
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector)), schema)["vector"]


def class_probabilities(
    rows: DataFrame,
    features: Sequence[Operand],
    label: Column,
    classes: int,
    penalty: float = 0.01,
) -> DataFrame:
    """Add ``probabilities``, one per class, from a logistic regression.

    ``label`` numbers the classes from 0. Only rows that have one and are not ``held_out`` are
    learned from. Without any, the column is null; with a single class, that class is certain.
    """
    examples = rows.withColumns(
        {"_features": dense_vector(features), "_label": label.cast("double")}
    )
    training = examples.filter(~F.col("held_out") & F.col("_label").isNotNull())
    lowest, highest = training.agg(F.min("_label"), F.max("_label")).first()
    if lowest == highest:
        certain = (
            None
            if lowest is None
            else [float(index == lowest) for index in range(classes)]
        )
        return rows.withColumn("probabilities", lit(certain).cast("array<double>"))
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        probabilityCol="_learned",
        regParam=penalty,
    ).fit(training)
    learned = vector_to_array(F.col("_learned"))
    padded = array(
        *(coalesce(get(learned, index), lit(0.0)) for index in range(classes))
    )
    return model.transform(examples).select(
        *rows.columns, padded.alias("probabilities")
    )


def k_means(
    rows: DataFrame, keys: Sequence[str], clusters: int, attempts: int = 3
) -> DataFrame:
    """Add ``cluster`` and ``centre_distance`` to rows with unique ``keys`` and a ``point``.

    There are never more clusters than distinct points. A fit that leaves a cluster empty is tried
    again from another start, up to ``attempts`` times.
    """
    clusters = rows.select("point").distinct().limit(clusters).count()
    if clusters < 2:
        return rows.withColumns({"cluster": lit(0), "centre_distance": lit(0.0)})
    examples = rows.withColumn("_features", array_to_vector(F.col("point")))
    # The random start depends on the order of the rows, so that order is fixed first.
    laid_out = examples.repartition(*keys).sortWithinPartitions(*keys)
    best, best_used = None, 0
    for seed in range(attempts):
        model = KMeans(
            featuresCol="_features",
            predictionCol="cluster",
            k=clusters,
            seed=seed,
            maxIter=100,
            solver="row",
        ).fit(laid_out)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        if used > best_used:
            best, best_used = model, used
        if used == clusters:
            break
    centres = array(*(lit(centre) for centre in best.clusterCenters()))
    squares = zip_with(
        "point", "_centre", lambda value, mean: (value - mean) * (value - mean)
    )
    gap = sqrt(array_sum(squares))
    return (
        best.transform(examples)
        .withColumn("_centre", centres[F.col("cluster")])
        .select(*rows.columns, "cluster", gap.alias("centre_distance"))
    )


def least_squares(
    rows: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """The weights that best explain ``target`` as a sum of ``features``; zeros without rows.

    One aggregation yields the normal equations, whose size depends only on the features.
    """
    size = len(features)
    terms = [*features, target]
    cells = [(row, col) for row in range(size) for col in range(row, size + 1)]
    sums = rows.agg(*(F.sum(terms[row] * terms[col]) for row, col in cells)).first()
    system = np.zeros((size + 1, size + 1))
    for (row, col), total in zip(cells, sums):
        system[row, col] = system[col, row] = total or 0.0
    weights, *_ = np.linalg.lstsq(
        system[:size, :size], system[:size, size], rcond=1e-10
    )
    return weights.tolist()


def ridge_prediction(
    training: DataFrame, features: Sequence[Column], target: Operand, penalty: float
) -> Column:
    """An expression for ``target`` from a ridge regression, fitted in one pass; 0 without rows."""
    if training.isEmpty():
        return lit(0.0)
    examples = training.select(dense_vector(features), to_column(target)).toDF(
        "features", "label"
    )
    model = LinearRegression(solver="normal", regParam=penalty).fit(examples)
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum_columns(
        weight * feature for weight, feature in zip(weights, features)
    )
