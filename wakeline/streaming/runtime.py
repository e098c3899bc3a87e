"""Start and monitor streaming queries, and read their output tables."""

from __future__ import annotations

import logging
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wakeline.sources.scratch import is_local_mode
from wakeline.sources.storage import StoragePath
from wakeline.sources.tables import build_file_stream_reader

logger = logging.getLogger(__name__)

_POLL_SECONDS = 1


def table_path(root: str) -> str:
    """Return the output table path for the job under ``root``."""
    return f"{root}/table"


def _read_stored_schema(spark: SparkSession, root: str) -> StructType:
    return StructType.fromJson(StoragePath(spark, f"{root}/schema.json").read_json())


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """Read the committed rows of a streaming Parquet sink, ignoring files from uncommitted batches."""
    return spark.read.schema(_read_stored_schema(spark, root)).parquet(table_path(root))


def stream_appended(spark: SparkSession, root: str) -> DataFrame:
    """Read a streaming Parquet sink as the source for a downstream streaming query."""
    return build_file_stream_reader(spark, _read_stored_schema(spark, root)).parquet(
        table_path(root)
    )


@contextmanager
def _local_shuffle_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core in local mode, unless the count is already configured."""
    conf_key = "spark.sql.shuffle.partitions"
    should_override = is_local_mode(spark) and spark.conf.get(conf_key, None) is None
    if should_override:
        spark.conf.set(conf_key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(conf_key)


@contextmanager
def _deferred_interrupts() -> Iterator[threading.Event]:
    """Defer ``KeyboardInterrupt`` until the block exits, as raising it mid-call would break the Spark connection."""
    interrupted = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    previous_handler = (
        signal.signal(signal.SIGINT, lambda *_: interrupted.set())
        if is_main_thread
        else None
    )
    try:
        yield interrupted
    finally:
        if previous_handler is not None:
            signal.signal(signal.SIGINT, previous_handler)
    if interrupted.is_set():
        raise KeyboardInterrupt


class StreamJob:
    """A group of streaming queries that run and stop together.

    ``every`` is the processing-time trigger interval. If it is ``None``, the ``availableNow`` trigger is used.
    """

    def __init__(self, every: str | None = None) -> None:
        self.every = every
        self.queries: list[StreamingQuery] = []
        self._logged_batch: dict[str, int] = {}

    def append(self, df: DataFrame, root: str) -> StreamJob:
        """Append a stream to the Parquet table under ``root`` with exactly-once semantics."""
        with self._stopping_on_error():
            schema_path = StoragePath(df.sparkSession, f"{root}/schema.json")
            if not schema_path.exists():
                schema_path.write_json(df.schema.jsonValue())
            self._start(
                df.sparkSession,
                df.writeStream.format("parquet").option("path", table_path(root)),
                root,
            )
        return self

    def each_batch(
        self,
        df: DataFrame,
        root: str,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> StreamJob:
        """Call ``batch_handler`` with each micro-batch and its ID. The last batch may be replayed after a crash."""
        with self._stopping_on_error():
            self._start(
                df.sparkSession, df.writeStream.foreachBatch(batch_handler), root
            )
        return self

    def wait(self) -> None:
        """Block until all available data is processed or, with a processing-time trigger, any query terminates.

        All queries are stopped on exit, including after a failure or interrupt.
        """
        termination_check = all if self.every is None else any
        with _deferred_interrupts() as interrupted:
            try:
                done = False
                while not (done or interrupted.is_set()):
                    done = termination_check(
                        [
                            query.awaitTermination(_POLL_SECONDS)
                            for query in self.queries
                        ]
                    )
                    self._log_progress()
            finally:
                self.stop()

    def stop(self) -> None:
        """Stop all queries. A new job can resume from their checkpoints."""
        for query in self.queries:
            query.stop()

    @contextmanager
    def _stopping_on_error(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.stop()
            raise

    def _start(self, spark: SparkSession, writer: DataStreamWriter, root: str) -> None:
        checkpoint = StoragePath(spark, f"{root}/checkpoint")
        if not checkpoint.exists() and StoragePath(spark, table_path(root)).exists():
            # Batch IDs would restart at 0, and the sink would silently skip IDs it has already committed.
            raise FileNotFoundError(
                f"{root} has a table but has lost its checkpoint; start under a new root"
            )
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        with _local_shuffle_settings(spark):
            self.queries.append(
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )

    def _log_progress(self) -> None:
        for query in self.queries:
            last_progress = query.lastProgress
            last_logged_batch_id = self._logged_batch.get(query.id, -1)
            if last_progress is None or last_progress.batchId <= last_logged_batch_id:
                continue
            for progress in query.recentProgress:
                if (
                    progress.batchId <= last_logged_batch_id
                    or not progress.numInputRows
                ):
                    continue
                self._logged_batch[query.id] = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                logger.info(
                    "Batch %d read %d rows %s",
                    progress.batchId,
                    progress.numInputRows,
                    metrics or "",
                )
