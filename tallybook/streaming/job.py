"""Start, resume and replay streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.session import temporary_settings
from tallybook.sources.scratch import scratch_scope

# State is never evicted, so keep it on disk instead of the heap unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``updates``, its micro-batch writer and a reader for the stored result.

    ``store`` receives each micro-batch and a label that is stable when the batch is replayed after
    a restart. Passing that label to every write gives exactly-once semantics.
    """

    updates: DataFrame
    store: Callable[[DataFrame, str], object]
    result: Callable[[], DataFrame]
    checkpoint: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every ``interval`` (e.g. ``"1 minute"``)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.updates.writeStream.outputMode("update").trigger(**trigger)
        spark = self.updates.sparkSession
        state_conf = {
            key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
        }
        with temporary_settings(spark, state_conf):
            return writer.foreachBatch(self._handle).start(
                checkpointLocation=self.checkpoint
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.updates.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            self.store(batch_df, f"{query_id}-{batch_id}")
