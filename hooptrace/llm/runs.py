"""Resumable corpus pipelines that checkpoint each stage to an output directory."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from hooptrace.llm.corpus import read_documents
from hooptrace.storage import Location, scratch_scope, write_table

Step = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Step]],
    corpus_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run ``stages`` in order on the documents in ``corpus_dir`` and return their results by name.

    Each stage writes a Parquet table ``<name>_<version>`` to ``output_dir``, which the next stage
    reads. Completed stages are skipped. The version is a hash of the input file metadata and the
    stage names so far, so a modified corpus produces new tables alongside the old ones. Code
    changes are not detected: rename the stage or use a different output directory.

    A stage's scratch space is released as soon as its table is written. An empty corpus produces
    empty tables.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("every stage needs a name of its own")
    docs = read_documents(spark, corpus_dir)
    version = _compute_input_version(spark, corpus_dir)
    results = {}
    for name, step in stages:
        version = hashlib.sha256(f"{version} {name}".encode()).hexdigest()[:16]
        table = f"{name}_{version}"
        success_marker = Location(spark, f"{output_dir}/{table}/_FINISHED")
        if not success_marker.exists():
            with scratch_scope():
                write_table(step(spark, docs, corpus_dir), output_dir, table)
            success_marker.touch()
        docs = results[name] = spark.read.parquet(f"{output_dir}/{table}")
    return results


def _compute_input_version(spark: SparkSession, corpus_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without opening the files."""
    files = spark.read.load(
        f"{corpus_dir}/{{{','.join(_INPUT_TABLES)}}}.parquet",
        "binaryFile",
        recursiveFileLookup=True,
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files.agg(digest).first()[0])
