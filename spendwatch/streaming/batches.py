"""Helpers to run streaming queries and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from spendwatch.schema import Table
from spendwatch.sources import scratch
from spendwatch.sources.store import Transaction, Store


def run_available_now(writer: DataStreamWriter, store: Store, stream_name: str) -> None:
    """Process all available data, keeping the stream's checkpoint in the store's folder."""
    checkpoint_path = f"{store.folder}/_streams/{stream_name}"
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()


def run_available_now_to_store(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Run the stream with `run_available_now`, committing one transaction per micro-batch.

    The batch ID is committed with the data, so a batch that Spark replays after failing just after
    the commit is detected and skipped. Column pruning does not cross `foreachBatch`, so select
    the columns that `process_batch` needs beforehand.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.notes.get("streams", {}).get(stream_name) == [query_id, batch_id]:
            return
        with scratch.temporary_stages(), store.change() as txn:
            process_batch(txn, batch_df)
            txn.notes.setdefault("streams", {})[stream_name] = [query_id, batch_id]

    run_available_now(
        stream_df.writeStream.foreachBatch(commit_batch), store, stream_name
    )


def filter_new_rows(
    batch_df: DataFrame,
    txn: Transaction,
    table: Table,
    *key_cols: str,
    bounds: Sequence | None = None,
) -> DataFrame:
    """Return the rows of `batch_df` whose key is not in `table`. Keys must be unique in the batch.

    The table scan is limited to the batch's range of the first key column, so when keys increase
    over time, Parquet statistics skip most historical data. Pass that range as `bounds` to avoid
    an extra scan of the batch.
    """
    if not txn.parts(table):
        return batch_df
    min_key, max_key = (
        bounds or batch_df.agg(F.min(key_cols[0]), F.max(key_cols[0])).first()
    )
    existing_df = txn.read(table).filter(col(key_cols[0]).between(min_key, max_key))
    return batch_df.join(existing_df, list(key_cols), "left_anti")
