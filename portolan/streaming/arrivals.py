"""Structured Streaming loads over a folder that receives arrival files over time.

Progress lives in a checkpoint folder: the file source records which files each micro-batch took,
and the sinks commit batch by batch, so a query stopped at any point (or whose driver dies) resumes
from the checkpoint without losing or repeating a file. All three queries take a declared schema,
as streaming file sources must not infer one.

* :func:`start_fact_stream` appends cleaned, date-decoded records to the Parquet fact. The Parquet
  file sink keeps its own commit log, so readers of the fact only see committed batches.
* :func:`start_daily_port_counts` keeps a running count per (arrival date, port). Late filings
  count under their own date; no watermark is used because no record may be dropped, and the state
  is bounded by dates x ports rather than by records.
* :func:`start_distinct_arrivals` drops records re-delivered in later files. Copies inside a batch
  are dropped per task before the shuffle. Its state holds a SHA-256 digest of every distinct record
  seen, in RocksDB, so it lives on local disk, not heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portolan.functions.dates import sas_date
from portolan.functions.missing import any_present
from portolan.operators.cleaning import clean_arrivals
from portolan.plans.model import build_fact
from portolan.sources import versions
from portolan.sources.schemas import ARRIVALS, DAILY_PORT_COUNTS


def read_arrival_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arrival files (Parquet) appearing under ``source`` (a folder or glob), oldest first.
    ``max_files_per_trigger`` caps the files per micro-batch (default: all that are available)."""
    reader = spark.readStream.schema(ARRIVALS).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_fact_stream(
    spark: SparkSession,
    source: str,
    fact_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new file's cleaned records, as fact rows, to the Parquet fact at ``fact_path``."""
    fact = build_fact(clean_arrivals(read_arrival_stream(spark, source, max_files_per_trigger)))
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", fact_path)
    )
    return _trigger(writer, available_now).start()


def start_daily_port_counts(
    spark: SparkSession,
    source: str,
    result_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a versioned table of cleaned arrivals per (decoded arrival date, port), replaced in one step
    after every micro-batch (NULL date and NULL port are groups of their own). Read it with
    :func:`read_daily_port_counts`."""
    cleaned = clean_arrivals(read_arrival_stream(spark, source, max_files_per_trigger))
    counts = cleaned.groupBy(sas_date("arrdate").alias("arrdate"), "i94port").agg(
        F.count(F.lit(1)).alias("arrivals")
    )

    made: list[list[str]] = []

    def publish(batch: DataFrame, _batch_id: int) -> None:
        # Replacing the whole (small) result per batch is idempotent, so a batch replayed after a
        # restart yields the same table. The result before stays for those who still read it.
        made.append(versions.replace_table(batch, result_path))
        if len(made) > 2:
            versions.discard(batch.sparkSession, made.pop(0))

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


def read_daily_port_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The counts after the last finished micro-batch."""
    return versions.read_table(spark, result_path, DAILY_PORT_COUNTS)


def _batch_copies_dropper():
    """A function keeping the distinct rows of each Arrow record batch (an Arrow group-by on every
    column, so NULL and NaN stay apart and nothing goes through per-row Python). Built as a
    closure so it ships to the Python workers by value, without importing this package there."""

    def drop(batches):
        import pyarrow as pa

        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
            yield from distinct.select(table.column_names).to_batches()

    return drop


#: Keeps state on local disk, within a bounded part of each executor's memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_with_state_on_disk(spark: SparkSession, writer) -> StreamingQuery:
    """Start the query with ``STATE_ON_DISK``. A query copies the session's settings as it starts, so the
    session gets its own back at once."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_distinct_arrivals(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pre_deduplicate: bool = True,
) -> StreamingQuery:
    """Append each arrival record the first time it is seen (all 28 columns equal, NULL equal to
    NULL); entirely empty records are dropped.

    The stateful deduplication shuffles on the whole record and, unlike an aggregate, does no
    map-side reduction, so a record delivered many times would send every copy to one task.
    ``pre_deduplicate`` first drops copies inside each Arrow batch of each task."""
    stream = read_arrival_stream(spark, source, max_files_per_trigger)
    # adding 0.0 turns -0.0 into the equal 0.0, which the comparisons below would tell apart
    doubles = {f.name: F.col(f.name) + 0.0 for f in ARRIVALS.fields if f.dataType.typeName() == "double"}
    present = stream.where(any_present(stream.columns)).withColumns(doubles)
    if pre_deduplicate:
        present = present.mapInArrow(_batch_copies_dropper(), present.schema)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*stream.columns)), 256))
    distinct = present.withColumn("__digest", digest).dropDuplicates(["__digest"]).drop("__digest")
    writer = (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )
    return _start_with_state_on_disk(spark, _trigger(writer, available_now))


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now query to finish, re-raising its failure if it had one. Raises
    TimeoutError if it still runs after ``timeout_seconds``."""
    if query.awaitTermination(timeout_seconds) is False:
        raise TimeoutError(f"the stream has not finished after {timeout_seconds} seconds")
    if query.exception() is not None:
        raise query.exception()
