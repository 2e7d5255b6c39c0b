"""File stream sources and exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillbook.sources.schemas import Table
from tillbook.sources.store import Draft, Store

CHECKPOINT_DIR = "_checkpoints"


@dataclass(frozen=True)
class Inbox:
    """A landing directory for raw Parquet files, with a subdirectory named after each table.

    By default, a job processes the available files and stops, and its next run resumes from the
    checkpoint. Set `poll_every` to a trigger interval, such as "1 minute", to keep it running.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def stream(self, table: Table) -> DataFrame:
        """Read a table's incoming files as a stream, cast to its declared types."""
        reader = self.spark.readStream.schema(table.raw_schema())
        # By default, Spark ignores files that are a week older than the newest it has seen.
        reader.options(maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d")
        # A glob pattern stops Spark from tying the checkpoint to one source directory, so a job
        # backfilled from another directory can resume here with its state intact.
        return table.typed(reader.parquet(f"{self.folder}/{{{table.name}}}"))

    def run(self, job: str, writer: DataStreamWriter, store: Store) -> None:
        """Run a streaming query until it terminates, checkpointing in the store's directory."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        checkpoint_path = f"{store.path}/{CHECKPOINT_DIR}/{job}"
        writer.trigger(**trigger).start(
            checkpointLocation=checkpoint_path
        ).awaitTermination()

    def apply(
        self,
        job: str,
        stream: DataFrame,
        store: Store,
        process_batch: Callable[[DataFrame, Draft], None],
        uses_state_store: bool = True,
    ) -> None:
        """Run `process_batch` on each micro-batch and commit its writes as a new store version.

        The batch id is committed with the tables to make writes idempotent. If Spark replays the
        last batch after a restart, the stored id shows whether it was already applied.

        Set `uses_state_store=False` for a stateless stream to save one pass over each batch.
        """
        last_batch_key = f"{job} batch"

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                if uses_state_store:
                    # Materialize the full batch, even on replay, so Spark commits its state store.
                    batch.count()
                if batch_id > store.latest().notes.get(last_batch_key, -1):
                    with store.publish() as draft:
                        process_batch(batch, draft)
                        draft.notes[last_batch_key] = batch_id
            finally:
                batch.unpersist()

        self.run(
            job,
            stream.writeStream.outputMode("update").foreachBatch(commit_batch),
            store,
        )
