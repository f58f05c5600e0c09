"""Base class and helpers for streaming jobs: explicit schemas, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.sources.tables import Tables
from shelfrank.sources.versioned_table import VersionedTable
from shelfrank.sources.workspace import cached


class StreamJob(ABC):
    """Base class for jobs that read the streams named in ``sources`` and write tables under ``output_dir``.

    The checkpoint is stored in the same folder, so a job restarted on that folder resumes
    without losing or duplicating rows. Static inputs are read as of the start of the job.
    """

    sources: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running at the trigger interval ``every``, e.g. ``"1 minute"``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def start_on_folders(
        self, input_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the job on the Parquet tables in ``input_dir``, reading their files in place."""
        return self.start(
            *map(Tables(self.spark, input_dir).stream, self.sources), every=every
        )

    def run_on(self, tables: Tables) -> DataFrame:
        """Process any new files in ``tables`` and return the job's result."""
        self.start_on_folders(tables.data_dir).awaitTermination()
        return self.result()


def batch_name(batch_id: int) -> str:
    """Return the change ID that a table records for a batch, so it can skip replays after a restart."""
    return f"batch-{batch_id}"


def add_counts(
    table: VersionedTable, counts: DataFrame, key: Sequence[str], change_id: str
) -> list[str]:
    """Idempotently add a batch's ``counts`` to the stored totals by ``key``. Return the affected partitions."""
    with cached(counts):
        partitions = table.parts_of(counts)
        sum_exprs = [
            F.sum(name).alias(name) for name in table.schema.names if name not in key
        ]
        table.commit(
            table.read(partitions).unionByName(counts).groupBy(*key).agg(*sum_exprs),
            partitions,
            change_id,
        )
    return partitions
