"""Streaming jobs that apply upserts and deletes to stored tables."""

from pyspark.sql import DataFrame

from deedbook.plans.live_gold import LiveGoldTable
from deedbook.plans.register import ChangeCallback, Register
from deedbook.streaming.runs import for_each_available, get_checkpoint_path


def upsert_register(
    updates_df: DataFrame, register: Register, on_change: ChangeCallback | None = None
) -> None:
    """Merge incoming records into an open register, resolving conflicts by batch date rather than arrival order.

    The register's journal logs every micro-batch, so a batch replayed after a failure is skipped.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        register.merge(batch_df, [f"micro-batch {batch_id}"], on_change)

    for_each_available(updates_df, merge_batch, get_checkpoint_path(register.table))


def upsert_gold(updates_df: DataFrame, gold_table: LiveGoldTable) -> None:
    """Update a gold table's exact medians as late, corrected and deleted sales arrive."""
    upsert_register(updates_df, gold_table.register, gold_table.open().follow)
