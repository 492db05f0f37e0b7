"""Write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from wardcast.functions.rows import sum_columns
from wardcast.operators.relational import union_all
from wardcast.session import settings
from wardcast.sources.folders import resolve_output_dir
from wardcast.sources.scratch import ScratchDir
from wardcast.sources.stored_table import StoredTable

# There is no watermark, so state is never evicted. It must be kept on disk and checkpointed incrementally.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A streaming job with a trigger and an output directory that holds its tables and checkpoint.

    Without an ``interval``, it processes the data that has arrived since its last run and stops. With one,
    such as "5 minutes", it triggers a micro-batch at that interval until the query is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        interval: str | None,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, name, output_dir)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str, keys: Sequence[str] = ()) -> StoredTable:
        return self._tables.setdefault(
            name, StoredTable(self.spark, f"{self.folder}/{name}", keys)
        )

    def run(
        self,
        stream_df: DataFrame,
        target_table: StoredTable,
        transform: Callable[
            [DataFrame, ScratchDir], DataFrame
        ] = lambda batch_df, scratch: batch_df,
        then: Callable[[str], None] = lambda tag: None,
    ) -> None:
        """Apply ``transform`` to each micro-batch and upsert it into ``target_table``, or append if unkeyed.

        ``then`` is called with the write's tag and should update downstream tables under the same tag.
        A batch replayed after a restart reuses its tag, which makes all of these writes idempotent.
        """

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            if target_table.has(tag):
                # Spark commits a batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with ScratchDir(self.spark, "micro_batch") as scratch:
                    write_fn = (
                        target_table.merge if target_table.keys else target_table.append
                    )
                    write_fn(transform(batch_df, scratch), tag=tag)
            then(tag)

        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        )
        missing_settings = {
            key: value
            for key, value in _STATE_STORE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        with settings(self.spark, missing_settings):
            query = writer.trigger(**self._trigger).start(
                outputMode="update", checkpointLocation=f"{self.folder}/progress"
            )
        query.awaitTermination()
        if not target_table.has("batch0"):
            # No data has arrived yet, so create empty tables for readers.
            process_batch(self.spark.createDataFrame([], stream_df.schema), "start")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them map-side.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def apply_count_deltas(
    counts_table: StoredTable, deltas_df: DataFrame, group_cols: Sequence[str], tag: str
) -> None:
    """Add signed count deltas to a small stored table, dropping groups whose first count column reaches 0."""
    count_cols = [name for name in deltas_df.columns if name not in group_cols]
    combined_df = (
        union_all(counts_table.read(), deltas_df)
        if counts_table.exists()
        else deltas_df
    )
    counts_table.replace(
        combined_df.groupBy(*group_cols)
        .agg(*sum_columns(count_cols))
        .filter(col(count_cols[0]) != 0),
        tag,
    )
