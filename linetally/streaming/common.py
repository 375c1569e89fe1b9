"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from linetally.plans.common import output_folder
from linetally.sources.paths import is_folder

FEED_SCHEMA = "topic_name string, part_no int, msg_offset bigint, msg_key binary, payload binary, produced_at timestamp_ntz"
RECORD_SCHEMA = "file_name string, line_no bigint, value string, loaded_at timestamp_ntz"
TEXT_SCHEMA = "doc_name string, line_no bigint, text string"
MESSAGE_ID = ["topic_name", "part_no", "msg_offset"]

# The file source skips files older than the newest one by more than this; no real file is.
MAX_FILE_AGE = "36500d"

# Messages are stored by ranges of this many offsets, so that a batch is compared with its own ranges only.
RANGE_OFFSETS = 1_000_000


def parquet_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream.

    ``glob`` picks file names; where it is the name of a table stored as a folder of files, the
    stream reads the files that land in that folder.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if glob and not set(glob) & set("*?[{") and is_folder(spark, f"{folder}/{glob}"):
        folder = f"{folder}/{glob}"
    elif glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_batches(stream: DataFrame, checkpoint: str, use: Callable[[DataFrame, str], None], mode: str = "append") -> None:
    """Give every micro-batch available now to ``use``, with a name no other batch has.

    The name joins the id that the checkpoint keeps for its query to the batch number. A batch
    that is replayed after a stop comes with the same name; a stream with a new checkpoint brings
    new names.
    """

    def named(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        use(batch, f"{query}-{number}")

    run_to_end(stream.writeStream.outputMode(mode).foreachBatch(named), checkpoint)


def land_new_messages(batch: DataFrame, name: str, path: str) -> DataFrame:
    """Save the messages of a batch that no other batch brought, and return them as saved.

    A message is known by its id alone, however late a copy comes. Saved messages are partitioned
    by topic, partition and range of offsets, and only the ranges in the batch are looked at. A
    replayed batch overwrites what it saved before. Messages of a partition are brought together
    first, so that each becomes about one file.
    """
    spark = batch.sparkSession
    place = ["topic_name", "part_no", "offset_range"]
    batch = batch.dropDuplicates(MESSAGE_ID).withColumn("offset_range", F.expr(f"msg_offset div {RANGE_OFFSETS}"))
    own = f"{path}/batch={name}"
    schema = StructType([*batch.schema.fields, StructField("batch", StringType())])
    try:
        known = spark.read.schema(schema).parquet(path).where(F.col("batch") != name)
    except AnalysisException:
        known = spark.createDataFrame([], schema)
    ranges = batch.select(*place).distinct()
    known = known.join(ranges, place, "left_semi").select(*MESSAGE_ID)
    new = batch.join(known, MESSAGE_ID, "left_anti").hint("rebalance", *place)
    new.write.mode("overwrite").partitionBy(*place).parquet(own)
    return spark.read.schema(batch.schema).parquet(own)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def job_folders(spark: SparkSession, out_dir: str | None, checkpoint: str | None, name: str) -> tuple[str, str]:
    """The job's output folder and its checkpoint folder (inside the output unless given)."""
    out = output_folder(spark, out_dir, name)
    return out, checkpoint or f"{out}/_checkpoint"
