"""Run a job's streaming queries with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docktally.books import Books
from docktally.functions.expressions import with_columns, aggregate_by
from docktally.jobs.manifest_index import ManifestIndex
from docktally.jobs.outputs import Outputs
from docktally.operators import intake
from docktally.plans import staging
from docktally.session import by_default, temporarily
from docktally.sources import schemas
from docktally.sources.readers import read_stream, read_table
from docktally.sources.tables import Table

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# A query copies the session config when it starts, so these only need to be set at that point.
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming job.

    With an ``interval``, such as "1 minute", the job keeps running; without one, it processes the available
    data and stops. ``files_per_batch`` limits the size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, however late duplicates arrive.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle. The timestamp
    is the micro-batch's, so it is stable on replay. The query must run in update mode.
    """
    timestamped_df = with_columns(stream_df, batch="current_timestamp()")
    aggregated_df = aggregate_by(
        timestamped_df, stream_df.columns, is_new="min(batch) = max(batch)"
    )
    return aggregated_df.filter("is_new").drop("is_new")


def deduplicate_by_key(
    stream_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key of a file stream. Only keys are kept in state.

    Rows are first deduplicated within each file split, so that a hot key does not overload a single task.
    """
    split_expr = "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split"
    split_deduplicated_df = stream_df.selectExpr(*columns, split_expr).dropDuplicates(
        [key, "split"]
    )
    return split_deduplicated_df.drop("split").dropDuplicates([key])


class StreamJob:
    """Context manager for a job's streaming queries. On exit, it awaits them and stops all if one fails.

    The job's tables and checkpoints are stored in the ``name`` subdirectory of the output folder.
    """

    def __init__(
        self, books: Books, outputs: Outputs, name: str, pace: TriggerConfig
    ) -> None:
        self._books = books
        self._pace = pace
        self._queries: list[StreamingQuery] = []
        self._backlogs: list[DataFrame] = []
        self._settings = ExitStack()
        self.outputs = Outputs(books.spark, f"{outputs.folder}/{name}")

    def __enter__(self) -> StreamJob:
        # Map-side deduplication holds all distinct rows of a split, so cap the split size. A file source
        # rereads that size from its original session on every batch, so the cap must last for the whole job.
        spark = self._books.spark
        if (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            > staging.TASK_INPUT_BYTES
        ):
            split_size_conf = {
                "spark.sql.files.maxPartitionBytes": str(staging.TASK_INPUT_BYTES)
            }
            self._settings.enter_context(temporarily(spark, split_size_conf))
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            while exc_value is None and not all(
                [q.awaitTermination(1) for q in self._queries]
            ):
                pass
        finally:
            self._settings.close()
            for query in self._queries:
                query.stop()

    def manifest_rows(self) -> DataFrame:
        """The valid manifest rows, copies included. The others go to ``quarantine/manifest``."""
        return self._valid_rows(
            schemas.MANIFEST, intake.manifest_status_expr(self._books.card), "manifest"
        )

    def exported_labels(self) -> DataFrame:
        """Stream the non-null ``tracking_id`` values of all manifest rows, valid or not."""
        return (
            self._feed(schemas.MANIFEST)
            .select("tracking_id")
            .filter("tracking_id IS NOT NULL")
        )

    def invoice_lines(
        self, columns: Sequence[str] = ("* EXCEPT (zone_billed, error_label)",)
    ) -> DataFrame:
        """The accepted invoice lines, each once. The others go to ``quarantine/invoices``."""
        valid_df = self._valid_rows(
            schemas.INVOICES, intake.invoice_status_expr(self._books.card), "invoices"
        )
        return deduplicate_by_key(valid_df, "invoice_line_id", columns)

    def manifest_index(self) -> ManifestIndex:
        """Return the job's manifest index, which persists across restarts."""
        return ManifestIndex(self._books, f"{self.outputs.folder}/manifest_index")

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Append a stateless stream to a Parquet directory."""
        self._start(
            name,
            stream_df.writeStream.format("parquet").option(
                "path", f"{self.outputs.folder}/{name}"
            ),
        )

    def apply_batches(
        self,
        stream_df: DataFrame,
        transforms: Mapping[Table, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Apply each table's transform to every micro-batch, in order, and add the result to that table.

        Writes are tagged with the batch ID, so replaying a batch is idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the whole batch so that its state is committed, even if the transforms read only part.
            batch_df.persist().count()
            try:
                for table, transform in transforms.items():
                    table.add(transform(batch_df), tag=f"batch{batch_id}")
            finally:
                batch_df.unpersist()

        self._start(
            "batches",
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def _feed(self, schema: schemas.Schema) -> DataFrame:
        books = self._books
        self._backlogs.append(read_table(books.spark, books.folder, schema))
        return read_stream(
            books.spark, books.folder, schema, self._pace.files_per_batch
        )

    def _valid_rows(
        self, schema: schemas.Schema, status_expr: str, name: str
    ) -> DataFrame:
        status_df = with_columns(self._feed(schema), status=status_expr)
        self.append(f"quarantine/{name}", status_df.filter(f"NOT {intake.IS_ACCEPTED}"))
        return status_df.filter(intake.IS_ACCEPTED).drop("status")

    def _task_sizes(self) -> dict[str, str]:
        """Return a shuffle partition config sized to the input backlog, to limit the data per task.

        A query's partition count is fixed at its first start, for both its state and its micro-batches.
        """
        conf = {}
        if self._backlogs:
            conf["spark.sql.shuffle.partitions"] = str(
                max(map(staging.partitions_for, self._backlogs))
            )
        return conf

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = f"{self.outputs.folder}/checkpoints/{name}"
        spark = self._books.spark
        with by_default(spark, _STATE_STORE_CONF), temporarily(
            spark, self._task_sizes()
        ):
            self._queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )
