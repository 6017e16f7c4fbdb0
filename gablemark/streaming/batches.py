"""Micro-batch processing with exactly-once semantics.

On restart, Spark replays the batch that was in progress. Each batch therefore has an id that is stable across
restarts and is passed to every table write, so tables can skip batches they have already committed.

Most streams here must detect arbitrarily late duplicates. A watermark cannot bound that state, and both Spark's
streaming deduplication and its custom stateful operators send all rows for a key to one task. State is instead
persisted in a table, which each batch is joined with after being deduplicated or aggregated.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gablemark.sources.tables import create_small_dataframe
from gablemark.storage.scratch import scratch_owned_by
from gablemark.storage.table import BATCH_SEPARATOR, Table, Warehouse


def run_available_now(
    writer: DataStreamWriter, warehouse: Warehouse, stream_name: str
) -> None:
    """Resume the stream from its checkpoint in `warehouse`, process all available data, then stop."""
    checkpoint = warehouse.path / "checkpoints" / stream_name
    query = (
        writer.option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Run the stream with `run_available_now`, calling ``write_batch(batch_df, batch_id)`` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers reset with a new checkpoint. The query id, stored in the checkpoint, keeps batch ids unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with ExitStack() as batch_scope, scratch_owned_by(batch_scope):
            write_batch(
                batch_df, f"{stream_name}-{query_id}{BATCH_SEPARATOR}{batch_number}"
            )

    run_available_now(
        stream_df.writeStream.foreachBatch(process_batch), warehouse, stream_name
    )


def stored_rows(table: Table, schema: str) -> DataFrame:
    """Read the columns in the DDL `schema` from `table`, or return an empty DataFrame if no batch has been written."""
    empty_df = create_small_dataframe(table.path.spark, [], schema)
    return table.read().select(*empty_df.columns) if table.exists() else empty_df
