"""Base classes for streaming jobs: checkpointing, idempotent batches and graceful shutdown."""

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagatlas.files import StorageDirectory
from tagatlas.scratch import scratch_scope
from tagatlas.session import is_local, settings_applied, shuffle_partitions
from tagatlas.sinks.layout import BatchId
from tagatlas.sinks.table import Table, merge_by_upsert

_POLL_SECONDS = 0.25
_IDLE_PROGRESS_SETTINGS = {"spark.sql.streaming.noDataProgressEventInterval": "0"}


@dataclass(frozen=True)
class Schedule:
    """The trigger and stop conditions of a streaming query.

    Without ``every``, the query processes all available input and then stops. With it, a batch is
    triggered every ``every`` seconds until ``duration`` seconds have elapsed, ``batches`` batches
    have completed, ``stop_file`` appears or, with ``until_idle``, no input is pending. If no stop
    condition is set, the query runs indefinitely.

    Any in-flight batch completes before the query stops. A timed run also drains the input received
    so far, as does any run with a non-replayable source, such as a socket.
    """

    every: float | None = None
    duration: float = math.inf
    batches: float = math.inf
    until_idle: bool = False
    stop_file: str | None = None

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.every is None:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.every * 1000)} milliseconds"}


AVAILABLE_NOW = Schedule()
TIMED = Schedule(every=5, duration=185)


class StreamJob(ABC):
    """Base class for jobs that write a stream's micro-batches to tables.

    An instance only holds references to its tables, so another process can construct the same job
    and call :meth:`result` while the stream is running.
    """

    output_mode = "append"

    def settings(self, spark: SparkSession) -> dict[str, object]:
        """Return the session config overrides that apply only to this query."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    def begin(self) -> None:
        """Called before the stream starts."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch. After a failure, the call is replayed with the same arguments."""

    def finish(self) -> None:
        """Called after the stream has stopped without an error."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results stored so far."""

    def run(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        schedule: Schedule = AVAILABLE_NOW,
        stop_event: Event | None = None,
    ) -> DataFrame:
        """Process ``stream_df``, resuming from ``checkpoint_path``, and return the result.

        Setting ``stop_event`` from another thread stops the run gracefully.
        """
        self.begin()
        deadline = time.monotonic() + schedule.duration
        self._process(stream_df, checkpoint_path, schedule, stop_event or Event())
        if time.monotonic() >= deadline and _is_replayable(stream_df):
            self._process(stream_df, checkpoint_path, AVAILABLE_NOW, Event())
        self.finish()
        return self.result()

    def _process(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        schedule: Schedule,
        stop_event: Event,
    ) -> None:
        spark, completed_batches = stream_df.sparkSession, 0

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            nonlocal completed_batches
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(batch_df.sparkSession):
                self.store(batch_df, BatchId(query_id, batch_number))
            completed_batches += 1

        with settings_applied(spark, _IDLE_PROGRESS_SETTINGS | self.settings(spark)):
            query = (
                self.prepare(stream_df)
                .writeStream.outputMode(self.output_mode)
                .trigger(**schedule.trigger())
                .foreachBatch(process_batch)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )
        deadline = time.monotonic() + schedule.duration
        stop_file = schedule.stop_file and StorageDirectory(spark, schedule.stop_file)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if (
                    stop_event.is_set()
                    or time.monotonic() >= deadline
                    or completed_batches >= schedule.batches
                    or (schedule.until_idle and _is_idle(query))
                    or (stop_file and stop_file.has(""))
                ):
                    (
                        _await_running_batch
                        if _is_replayable(stream_df)
                        else _await_next_batch
                    )(query)
                    break
        finally:
            query.stop()


# A job's ``run`` method with the stream and checkpoint arguments already bound.
JobRunner = Callable[..., DataFrame]


def run_chained(
    upstream: JobRunner, downstream: JobRunner, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Run a job and a downstream job that consumes its output; return the downstream result.

    When either job ends, the other stops. The downstream job then drains the remaining output.
    """
    if schedule.every is None:
        upstream(schedule)
    else:
        stop_event = Event()
        with ThreadPoolExecutor(1) as pool:
            downstream_future = pool.submit(
                downstream, replace(AVAILABLE_NOW, every=schedule.every), stop_event
            )
            downstream_future.add_done_callback(lambda _: stop_event.set())
            try:
                upstream(schedule, stop_event)
            finally:
                stop_event.set()
            downstream_future.result()
    return downstream(AVAILABLE_NOW)


def _is_replayable(stream_df: DataFrame) -> bool:
    """Return whether the stream has a file source, which the next run can read again."""
    return "FileSource[" in stream_df._jdf.queryExecution().analyzed().toString()


def _await_next_batch(query: StreamingQuery) -> None:
    """Block until a trigger that starts after this call has completed."""
    now = datetime.now(UTC)
    while not query.awaitTermination(_POLL_SECONDS):
        if (progress := query.lastProgress) and datetime.fromisoformat(
            progress["timestamp"]
        ) > now:
            return


def _is_idle(query: StreamingQuery) -> bool:
    has_progress = query.lastProgress is not None
    status = query.status
    return (
        has_progress and not status["isTriggerActive"] and not status["isDataAvailable"]
    )


def _await_running_batch(query: StreamingQuery) -> None:
    """Block until the in-flight batch, if any, is committed."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return


class StatefulJob(StreamJob):
    """An aggregation backed by Spark's state store; each batch contains only the updated rows."""

    output_mode = "update"

    def settings(self, spark: SparkSession) -> dict[str, object]:
        # In update mode, a batch with no input produces no output.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
        if is_local(spark):
            # Every batch commits every state partition, so more than one per core is just overhead.
            num_cores = spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = min(
                num_cores, shuffle_partitions(spark)
            )
        return settings

    @staticmethod
    def advance_state(batch_df: DataFrame) -> None:
        """Evaluate an already-written batch on replay; otherwise its state is not committed."""
        batch_df.write.format("noop").mode("append").save()


class UpsertJob(StatefulJob):
    """A stateful job that upserts changed rows into a table, rewriting the affected partitions."""

    def __init__(self, table: Table, keys: Sequence[str]):
        self.table = table
        self._keys = keys

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.table.holds(batch_id):
            self.advance_state(batch_df)
        self.table.merge(batch_df, merge_by_upsert(*self._keys), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
