"""Read and write reports as delimited text with a header. Nulls are written as empty fields."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hooptrace.operators.ranking import Order
from hooptrace.storage import Location, TemporaryFolder, table_path


def write_delimited(
    df: DataFrame, path: str, order_by: Order, separator: str = " "
) -> None:
    """Write a report as a single file at ``path``, sorted by ``order_by`` if non-empty.

    The file is written to a hidden staging path and then renamed, so it replaces an existing report
    atomically and an interrupted run leaves no partial output. A single task writes it, which suits
    reports with a few rows per player; use :func:`write_delimited_parts` if they grow with the data.
    """
    spark = df.sparkSession
    with TemporaryFolder(
        spark, posixpath.dirname(path) or ".", "_draft"
    ) as temp_folder:
        staging_path = f"{temp_folder}/report"
        output_df = (
            df.repartition(1).sortWithinPartitions(*order_by)
            if order_by
            else df.repartition(1)
        )
        output_df.write.csv(staging_path, sep=separator, header=True, escape='"')
        (part_file,) = (
            name
            for name in Location(spark, staging_path).names()
            if name.startswith("part-")
        )
        Location(spark, f"{staging_path}/{part_file}").move_onto(path)


def write_delimited_parts(
    df: DataFrame, folder: str, name: str, separator: str = " "
) -> str:
    """Write a table of any size as ``name`` in ``folder``, one file with a header per partition.

    Overwrites any existing table with the same name. Returns the table's path.
    """
    path = table_path(df.sparkSession, folder, name)
    df.write.csv(path, mode="overwrite", sep=separator, header=True, escape='"')
    return path


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = " "
) -> DataFrame:
    """Read a report whose columns match ``schema`` by position."""
    return spark.read.csv(
        path, schema=schema, sep=separator, header=True, escape='"', mode="FAILFAST"
    )
