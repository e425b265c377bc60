"""Continuous ingestion of landed files.

* :func:`start_bronze_ingest` copies landed component or relation sightings
  into a typed silver Parquet table. The file source remembers processed
  files in the checkpoint, so a restart reads only new files; files are taken
  in any order whatever their modification time (``maxFileAge`` is set far
  beyond any landing delay, since the default skips files older than a week
  relative to the newest). Rows whose time text does not parse are kept with
  a NULL time and counted in the query's observed metrics.
* :func:`start_advisory_feed_stream` applies the incremental advisory sync to
  each micro-batch with ``foreachBatch``. The cursor is read once, when the
  stream first starts, and kept with its checkpoint, so revisions that land late
  are loaded after a restart too; each batch appends children then root rows to the store, and
  a replayed batch finds its rows already loaded and writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depradar import schemas
from depradar.operators.advisories import EPOCH, micros_to_instant
from depradar.operators.typed import typed_components, typed_relations, unparsed_time_count
from depradar.plans.advisory_store import AdvisoryStore
from depradar.sources import fs

KEEP_EVERY_FILE_AGE = "36500d"
# Files per micro-batch: a large backlog becomes many bounded batches, not one huge first batch.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000

_KINDS = {
    "components": (schemas.BRONZE_COMPONENTS, typed_components, "last_update"),
    "dependency_relations": (schemas.BRONZE_RELATIONS, typed_relations, "detected_at"),
}


def read_landed(
    spark: SparkSession, source: str, schema: StructType, fmt: str = "json", glob: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """A streaming DataFrame over files landing under ``source``."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", KEEP_EVERY_FILE_AGE)
    if fmt == "json" and glob is None:
        glob = "*.json*"
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def start_bronze_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    target: str,
    checkpoint: str,
    fmt: str = "json",
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Stream landed ``table`` files ('components' or 'dependency_relations') into silver at ``target``."""
    schema, to_silver, time_col = _KINDS[table]
    landed = read_landed(spark, source, schema, fmt, glob, max_files_per_trigger)
    observed = landed.observe(
        f"{table}_ingest",
        F.count(F.lit(1)).alias("rows"),
        unparsed_time_count(landed, time_col).alias("unparsed_times"),
    )
    writer = (
        to_silver(observed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _first_cursor(spark: SparkSession, store: AdvisoryStore, path: str) -> dt.datetime:
    """The store's cursor when the stream with this checkpoint first started."""
    if not fs.committed(spark, path):
        micros = (store.cursor() - EPOCH) // dt.timedelta(microseconds=1)
        spark.createDataFrame([(micros,)], "micros long").write.mode("append").parquet(path)
    return micros_to_instant(spark.read.schema("micros long").parquet(path).agg(F.min("micros")).first()[0])


def start_advisory_feed_stream(
    spark: SparkSession,
    source: str,
    store: AdvisoryStore,
    checkpoint: str,
    fmt: str = "parquet",
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Stream landed advisory pages into ``store`` under the cursor of the stream's first start."""
    cursor = _first_cursor(spark, store, f"{checkpoint.rstrip('/')}/first_cursor")
    landed = read_landed(spark, source, schemas.ADVISORY_FEED, fmt, glob, max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        store.sync(batch, cursor=cursor)

    writer = landed.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 hours")
    return writer.start()
