"""Read a season stored as a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hooptrace.sources import schemas


def read_table(spark: SparkSession, season: str, name: str) -> DataFrame:
    """Read ``<season>/<name>.parquet``, a file or a folder, with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{season}/{name}.parquet")


def read_tables(spark: SparkSession, season: str, *names: str) -> list[DataFrame]:
    """Read several tables of a season."""
    return [read_table(spark, season, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).filter(lit(False))
