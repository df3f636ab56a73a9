"""The streaming job runner and shared upsert sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A stream writer and a reader for its output. Progress is checkpointed in `output_dir`, so the job can resume."""

    writer: DataStreamWriter
    output_dir: str
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.result()


def upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str
) -> StreamJob:
    """Upsert a streaming aggregation into a keyed table, writing only the rows that each batch updates."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{output_dir}/table", aggregated_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # This retried batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return StreamJob(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        table.read,
    )
