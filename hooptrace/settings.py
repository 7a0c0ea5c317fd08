"""Session settings. They tune how work is distributed across tasks, never query semantics."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that ``--conf`` or ``spark.conf.set`` can override."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Groups with more rows than this are treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = Setting("spark.hooptrace.crowdedRows", 100_000)

# Target tracking rows per sort or aggregation task, once the feed exceeds this many per core.
ROWS_PER_TASK = Setting("spark.hooptrace.taskRows", 1_000_000)

# Number of consecutive frames (or event numbers) of a game processed as one block.
BLOCK_LENGTH = Setting("spark.hooptrace.blockLength", 2048)

# Maximum number of keys to inline in a filter. Larger key sets are handled without inlining.
LISTED_KEYS = Setting("spark.hooptrace.listedKeys", 10_000)

# Delivered files larger than this many bytes are parsed in parallel.
LARGE_FILE_BYTES = Setting("spark.hooptrace.largeFileBytes", 2 * 1024 * 1024)

# Folder maintained by ``refresh``. If set, queries read its positions and skip cleaning the feed.
STORED_TABLES = "spark.hooptrace.storedTables"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Without this, AQE skips skew join optimization when it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should not generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Incremental and iterative jobs reuse more distinct plans than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each column adds many Py4J calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "hooptrace") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
