"""Exact quantiles and bootstrap intervals for groups of any size."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hooptrace.functions.columns import clamp
from hooptrace.operators.sequences import transform_sequences
from hooptrace.storage import stage


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute each group's linearly interpolated quantiles of ``value`` at the named ``levels``.

    Spark's ``percentile`` holds all of a group's values in one task's memory. This ranks the values
    instead and interpolates between the two ranks around each level.
    """
    values = stage(rows.select(*keys, value).where(col(value).isNotNull()))

    def interpolate_quantile(level: float) -> Column:
        position = level * (col("group_size") - 1)
        lower, upper = (
            F.max(when(col("row_no") - 1 == round_fn(position), col(value)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    return (
        transform_sequences(values, keys, [value], lambda df, spec: spec.ranked(df))
        .groupBy(*keys, "group_size")
        .agg(
            *(interpolate_quantile(level).alias(name) for name, level in levels.items())
        )
        .drop("group_size")
    )


def bootstrap_mean(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    identity: Sequence[str],
    levels: Mapping[str, float],
    num_resamples: int = 2000,
    chunk_size: int = 1000,
) -> DataFrame:
    """Compute each group's ``size``, ``mean`` and bootstrap quantiles of the mean at ``levels``.

    Within a group, rows with the same ``identity`` must have the same ``value``. They are collapsed
    into one weighted row, and sorting by identity makes the random draws deterministic. Each group
    is split into chunks of about ``chunk_size`` identities, which are resampled in separate tasks.
    A single multinomial, seeded by the group key, allocates each resample's draws across chunks, so
    this is equivalent to the standard bootstrap at any group size.
    """
    weighted = stage(
        rows.groupBy(*keys, *identity).agg(
            F.min(value).alias("value"), count("*").alias("weight")
        )
    )
    group_stats = weighted.groupBy(*keys).agg(
        ceil(count("*") / chunk_size).alias("chunks"),
        F.sum("weight").alias("size"),
        (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    observations = sort_array(
        collect_list(struct(struct(*identity), "value", "weight"))
    )
    chunks = stage(
        weighted.join(group_stats.select(*keys, "chunks"), list(keys))
        .groupBy(*keys, pmod(xxhash64(*identity), "chunks").alias("chunk"))
        .agg(
            observations["value"].alias("values"),
            observations["weight"].alias("weights"),
            F.sum("weight").alias("size"),
        )
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "size")))
    chunk_metadata = chunks.groupBy(*keys).agg(
        sorted_chunks["chunk"].alias("all"), sorted_chunks["size"].alias("sizes")
    )

    def resample_chunk(key: tuple, chunk_pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk_pdf.iloc[0]
        seed = int(chunk["seed"]) % 2**64
        sizes = chunk["sizes"]
        draws_per_chunk = np.random.default_rng(seed).multinomial(
            sum(sizes), sizes / sum(sizes), num_resamples
        )
        draw_counts = draws_per_chunk[:, np.searchsorted(chunk["all"], chunk["chunk"])]
        rng = np.random.default_rng([seed, 1 + int(chunk["chunk"])])
        sums = (
            rng.multinomial(draw_counts, chunk["weights"] / chunk["size"])
            @ chunk["values"]
        )
        partial_means = {
            "resample_no": np.arange(num_resamples),
            "part": sums / sum(sizes),
        }
        return pd.DataFrame({**dict(zip(keys, key)), **partial_means})

    schema = (
        weighted.select(*keys).schema.add("resample_no", "long").add("part", "double")
    )
    resampled_means = (
        chunks.join(chunk_metadata, list(keys))
        .withColumn("seed", xxhash64(*keys))
        .repartition(*keys, "chunk")
        .groupBy(*keys, "chunk")
        .applyInPandas(resample_chunk, schema)
        .groupBy(*keys, "resample_no")
        .agg(F.sum("part").alias("resampled"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("resampled")).alias("means"))
    )

    def get_quantile(level: float) -> Column:
        estimate = get("means", F.round(level * (size("means") - 1)).cast("int"))
        return clamp(estimate, "least", "most")

    return group_stats.join(resampled_means, list(keys)).select(
        *keys,
        "size",
        "mean",
        *(get_quantile(level).alias(name) for name, level in levels.items())
    )
