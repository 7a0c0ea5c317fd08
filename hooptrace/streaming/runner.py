"""Stream Parquet files from source folders into an incremental table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hooptrace.jobs.batches import Batch, BatchCheckpoint, iter_pending_batches
from hooptrace.jobs.incremental import IncrementalTable
from hooptrace.sources import schemas
from hooptrace.storage import write_table


def start_stream(
    table: IncrementalTable,
    source_paths: Mapping[str, str],
    files_per_batch: int = 1000,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Start a stream that updates ``table`` from each feed's folder in ``source_paths``.

    The checkpoint is stored with the table, so a new call resumes where the last one stopped. Spark
    may reprocess the last batch after a failure, which is safe because applying it is idempotent.
    """

    def read_feed_stream(feed: str) -> DataFrame:
        return (
            table.spark.readStream.schema(
                schemas.select_fields(schemas.TABLES[feed], table.feeds[feed])
            )
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True)
            .parquet(source_paths[feed])
            .withColumn("feed", lit(feed))
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch = {
            feed: batch_df.filter(col("feed") == feed).select(*columns)
            for feed, columns in table.feeds.items()
        }
        table.apply(batch_no, batch)

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    writer = (
        reduce(union_by_name, map(read_feed_stream, table.feeds))
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", table.progress_folder("stream"))
    )
    return (writer.trigger(availableNow=True) if until_caught_up else writer).start()


def replay(
    table: IncrementalTable, archive: Mapping[str, DataFrame], batches: int = 3
) -> DataFrame:
    """Backfill a streaming table from archived feeds and return its final contents.

    Rows are replayed in arrival order. The stream stops after each batch and resumes from its
    checkpoint, as it does when run on a schedule. A replay can be rerun after an interruption,
    or after rows of any age have been added to the archive.
    """
    source_paths = {feed: f"{table.path}/replay/{feed}" for feed in table.feeds}
    state_path = f"{table.path}/replay/deliveries"
    checkpoint = BatchCheckpoint(table.spark, f"{state_path}/count")

    def get_pending_rows(batch: Batch, feed: str) -> DataFrame:
        new_df = batch.new_rows(archive[feed]).select(*table.feeds[feed])
        if batch.restated is None:
            return new_df
        previous_paths = (
            f"{source_paths[feed]}/{batch_no}" for batch_no in range(batch.number)
        )
        delivered_df = table.spark.read.schema(new_df.schema).parquet(*previous_paths)
        delivered_df = delivered_df.join(batch.restated, "game_id", "left_semi").select(
            new_df.columns
        )
        late_df = (
            batch.restated_rows(archive[feed])
            .select(new_df.columns)
            .exceptAll(delivered_df)
        )
        return new_df.unionByName(late_df)

    def process_available_files() -> None:
        start_stream(table, source_paths, until_caught_up=True).awaitTermination()

    start_batch_no = checkpoint.value()
    for batch in iter_pending_batches(archive, state_path, start_batch_no, batches):
        for feed in table.feeds:
            write_table(
                get_pending_rows(batch, feed), source_paths[feed], str(batch.number)
            )
        checkpoint.advance()
        process_available_files()
    if 0 < start_batch_no == checkpoint.value():
        process_available_files()
    return table.read()
