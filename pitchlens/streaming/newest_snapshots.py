"""Each entity's newest snapshot, kept current while snapshot files arrive.

A Structured Streaming aggregation keeps one state row per entity: the
``max_by`` of the whole row under the newest-snapshot ordering (latest
calendar day, then smallest ``seq``, undated rows last). That state is
independent of arrival order, late rows and exact repeats, so a restarted
query that replays a batch from its checkpoint reaches the same state.

Each micro-batch's changed entities are written to their own
``batch=<id>`` folder, overwritten if the batch is replayed, so a restart
neither loses nor double-counts a change. The current table is the newest
row per entity over all written changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlens.operators.snapshots import newest_per_key, newest_rank

# Files that are already there are taken in batches of about this size. Every batch has a fixed
# cost for its state and its checkpoint, so a batch per file takes long for many small files.
BATCH_BYTES = 1 << 30


def as_glob(path: str) -> str:
    """``path`` as a glob matching exactly that name, so a single file can be streamed too.

    The file stream source lists folders and globs; a bracketed last letter
    makes a glob without widening what it matches.
    """
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def snapshot_stream(spark: SparkSession, source: str, schema: T.StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    """A stream of snapshot rows from the Parquet files at ``source`` (a file, a folder or a glob).

    A batch takes ``files_per_batch`` files, or files of about ``BATCH_BYTES`` if that is None.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    rows = spark.readStream.schema(schema).option(*limit).parquet(source)
    return rows.select(*[F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name)
                         if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
                         for f in schema.fields])


def newest_state(stream: DataFrame, key: str, date_col: str = "date", order_col: str = "seq") -> DataFrame:
    """The streaming aggregate: one newest row per ``key``."""
    keep = [c for c in stream.columns if c != key]
    return (stream.groupBy(key)
            .agg(F.max_by(F.struct(*keep), newest_rank(date_col, order_col)).alias("_row"))
            .select(*[F.col(key) if c == key else F.col(f"_row.`{c}`").alias(c) for c in stream.columns]))


def start_newest_snapshots(spark: SparkSession, source: str, schema: T.StructType, key: str,
                           changes: str, checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; changed entities of batch ``b`` land in ``<changes>/batch=<b>``."""
    state = newest_state(snapshot_stream(spark, source, schema, files_per_batch), key)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id:012d}")

    writer = (state.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_snapshots(spark: SparkSession, changes: str, key: str, schema: T.StructType) -> DataFrame:
    """The newest row per entity over every change written so far (empty before the first batch)."""
    try:
        written = spark.read.schema(schema).parquet(changes)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return newest_per_key(written.select(*schema.fieldNames()), key)
