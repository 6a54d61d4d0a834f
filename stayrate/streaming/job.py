"""Base class for streaming jobs, covering the file source and checkpointing, plus table replay."""

import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayrate.sources import storage
from stayrate.sources.tables import TABLE_SCHEMAS, load, get_table_path, write_parquet

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3

_REPLAY_FILE_BYTES = 32 * 1024**2


class StreamJob(ABC):
    """Streams a directory of Parquet files, storing its tables and checkpoint under ``output``.

    ``source`` names the table that defines the input schema. Lookup tables are read from
    ``data_dir``.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, data_dir: str, output: str):
        self.spark = spark
        self.data_dir = data_dir
        self.output = output

    def set_up(self) -> None:
        """Initialize any state required before the first batch. Called on every start."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateless transformations, which also determine what is read from the files."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. Must be idempotent, as a restart may replay the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process the available files and stop, or poll every ``interval`` (e.g. "1 minute")."""
        self.set_up()
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source])
        # The default maxFileAge would skip files more than a week older than the newest one.
        stream_reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_reader.parquet(landing_dir))
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def path(self, name: str) -> str:
        """Return a path under the job's output directory."""
        return storage.join_path(self.output, name)


def replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
    **job_options: str,
) -> DataFrame:
    """Replay a stored table through a new job in several micro-batches and return the result.

    The table is streamed in place, or repartitioned first if it has fewer files than batches.
    """
    output = storage.new_run_folder(spark, f"{job_class.source}-stream")
    job = job_class(spark, data_dir, output, **job_options)
    source_df = load(spark, data_dir, job.source)
    landing_dir = get_table_path(data_dir, job.source)
    num_files = len(source_df.inputFiles())
    if num_files < num_batches:
        batch_bytes = storage.size_in_bytes(spark, landing_dir) / num_batches
        num_files = num_batches * max(math.ceil(batch_bytes / _REPLAY_FILE_BYTES), 1)
        landing_dir = job.path("landing")
        write_parquet(source_df.repartition(num_files), landing_dir)
    job.start(landing_dir, num_files // num_batches).awaitTermination()
    return job.result()
