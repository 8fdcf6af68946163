"""Run streaming queries that pass each micro-batch to a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from aislewise.session import scratch_scope, unless_set
from aislewise.sources.folders import Folder
from aislewise.sources.tables import CHECKPOINT_DIR

BatchHandler = Callable[[DataFrame, str], None]

# Keep state that grows with order volume on executor disks, and checkpoint only its changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    handler: BatchHandler,
    folder: Folder,
    every: str | None,
    mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for every micro-batch, checkpointing under ``folder``.

    ``every`` is a trigger interval such as "3 seconds"; if None, the query processes the available data and stops.
    An interrupted batch is retried with the same ID. IDs are never reused for other batches, even after
    a checkpoint reset, so a sink can use them for idempotent writes.
    """
    checkpoint = folder / CHECKPOINT_DIR

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            handler(
                batch_df, f"{checkpoint.read_json('metadata')['id']}-{epoch_id:010d}"
            )

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with unless_set(stream.sparkSession, _ROCKSDB_STATE_CONF if large_state else {}):
        return writer.start()


class MicroBatchTrigger:
    """Forces the job in a folder to run a micro-batch when it has no new rows and would otherwise stay idle."""

    def __init__(self, job: Folder):
        self._folder = job / "wake_ups"
        self._last: Folder | None = None

    def waking(self, stream: DataFrame) -> DataFrame:
        """Union ``stream`` with a source that watches for trigger files but emits no rows."""
        reader = stream.sparkSession.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        trigger_stream = reader.text(self._folder.create().path).filter(lit(False))
        return stream.union(
            trigger_stream.select(
                *[lit(None).cast(field.dataType) for field in stream.schema]
            )
        )

    def ring(self) -> None:
        with self._folder.draft() as staging:
            staging.write_json("wake_up", {})
            previous, self._last = self._last, staging.publish_as(
                self._folder / staging.name
            )
        if previous:
            previous.discard()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the rest."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
