"""Reading tables as streams and publishing running aggregates.

Streams read Parquet files with the table's declared schema. A running
aggregate is kept in the state store and emitted in complete mode; every
micro-batch overwrites the published table with the current result, so the
table always holds the totals of every file processed so far. Progress
(which files were read) and state live in the checkpoint folder: after a
stop, restarting with the same checkpoint resumes at the first unprocessed
file and re-runs an unfinished batch with the same input, so nothing is lost
or counted twice. A batch's publish is idempotent (it rewrites the table), so
re-running it is harmless.

Aggregation state grows with the number of groups and, where a stream drops
repeated ids, with the number of distinct ids; on a cluster set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB provider so
that state lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trueup.sources.keyed import KeyedTable
from trueup.sources.schemas import SCHEMAS
from trueup.sources.sinks import STATE_DIR_CONF, job_folder
from trueup.sources.tables import table_path


def stream_files(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files landing in `folder` as rows of table `name` (declared schema)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a single file, whose own path then ends in its name."""
    found = spark.read.format("binaryFile").load(path).select("path").limit(1).first()
    return found is not None and found[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table `name` of a tables folder, whether it is a folder of files or a single file.

    A single-file table is streamed from the tables folder with a file-name
    filter, since a stream source must be a folder.
    """
    path = table_path(tables_dir, name)
    leaf = path.rsplit("/", 1)[-1]
    if _is_file(spark, path):
        return stream_files(spark, tables_dir.rstrip("/"), name, max_files_per_trigger, leaf)
    return stream_files(spark, path, name, max_files_per_trigger)


def start_complete(aggregate: DataFrame, table_dir: str, checkpoint_dir: str,
                   available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a stream that republishes the whole running aggregate to `table_dir` after every batch.

    With `available_now` the query processes every file present at start (in
    as many batches as the source options make) and then stops; otherwise it
    runs until stopped.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_folders(spark: SparkSession, job: str, tables_dir: str, state_dir: str | None = None) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a job run.

    With `state_dir` or the session setting `trueup.state.dir` these are fixed, so running again
    resumes the same stream; otherwise a new run folder is used, starting from nothing.
    """
    base = state_dir.rstrip("/") if state_dir else job_folder(spark, STATE_DIR_CONF, "streams", job, tables_dir)
    return f"{base}/table", f"{base}/checkpoint"


def run_until_caught_up(spark: SparkSession, aggregate: DataFrame, job: str, tables_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    """Process every available file, then return the published table."""
    table_dir, checkpoint_dir = run_folders(spark, job, tables_dir, state_dir)
    start_complete(aggregate, table_dir, checkpoint_dir).awaitTermination()
    return spark.read.parquet(table_dir).select(*aggregate.columns)


def update_until_caught_up(stream: DataFrame, checkpoint_dir: str, publish: Callable[[DataFrame], None]) -> None:
    """Hand every batch of `stream` to `publish`, until all available files are read.

    An aggregate hands over only the groups that the batch changed. A batch that was cut off comes
    again after a restart, so publishing it twice must change nothing.
    """
    (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
     .foreachBatch(lambda batch, _: publish(batch)).trigger(availableNow=True).start().awaitTermination())


def run_keyed(spark: SparkSession, aggregate: DataFrame, keys: list[str], job: str, tables_dir: str,
              state_dir: str | None = None) -> DataFrame:
    """Like `run_until_caught_up`, but a batch rewrites only the parts of the table whose keys it changed."""
    table_dir, checkpoint_dir = run_folders(spark, job, tables_dir, state_dir)
    table = KeyedTable(spark, table_dir, aggregate.schema, keys)
    update_until_caught_up(aggregate, checkpoint_dir, table.update)
    return table.read()
