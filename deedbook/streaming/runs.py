"""Helpers for running streaming queries to completion with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from deedbook.sources.tables import Table


def get_checkpoint_path(table: Table) -> str:
    """Return a checkpoint path inside the table directory, so the table and checkpoint are deleted together."""
    return f"{table.path}/_checkpoint"


def append_available(df: DataFrame, table: Table) -> None:
    """Append all available rows to the table. The file sink's metadata log guarantees exactly-once writes."""
    writer = (
        df.select(*table.schema.names)
        .writeStream.format("parquet")
        .partitionBy(table.partition)
    )
    _run_available_now(writer.option("path", table.path), get_checkpoint_path(table))


def for_each_available(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each available micro-batch and its ID. The last batch is replayed after a failure."""
    _run_available_now(
        df.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint_path
    )


def _run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
