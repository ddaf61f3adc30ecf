"""Streaming ingestion of the price change feed.

Landed change-feed payload files (JSON, one payload per file, declared
schema) are read as a file stream. Every query checkpoints its progress, so
a stop and restart neither loses nor repeats a file, and every sink is
written so that replaying a micro-batch changes nothing. Results therefore
do not depend on how files are batched, on their order or on restarts.

- ``ingest_price_deltas`` folds entries into the daily table: each batch is
  reduced to one row per station, fuel and day, merged with the stored
  rows of the dates it touches (the latest observation wins, which
  duplicates and late files cannot change) and those dates are rewritten.
  Optionally the per-day fuel summary of the touched dates is refreshed.
- ``stream_current_prices`` keeps the latest valid price per station and
  fuel in the streaming state store.
- ``stream_price_changes`` counts each distinct entry once per file in the
  state store, with the first file it arrived in.
- ``stream_rejects`` appends failing entries with their reason to a
  quarantine table through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pricemart import schemas
from pricemart.functions import cents_to_dollars, parse_decimal, parse_wallclock, mean_half_up, trim_spaces
from pricemart.operators.latest import latest_per_key
from pricemart.operators.upsert import DatePartitionedStore
from pricemart.plans import daily as daily_mod
from pricemart.plans.quality import reject_reason

CHANGE_FEED = "prices/new"

# Settings of how many tasks look up files, and into how many partitions rows and state are dealt.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def delta_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of change-feed payload rows from the landed JSON files.

    Each file holds one reply as the service sent it, possibly indented over
    many lines, so files are parsed whole (``multiLine``). Endpoint, fetch
    time and file id come from the file, or else from the folders above it (see
    ``sources.payloads``).
    """
    reader = spark.readStream.schema(schemas.PRICE_PAYLOADS).option("multiLine", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing).where(F.col("endpoint") == CHANGE_FEED)


def _process_landed(writer: DataStreamWriter, spark: SparkSession, checkpoint: str) -> None:
    """Run a stream until the files present now are processed (``availableNow``).

    Spark looks up the files of each batch again, by default with a task for
    each of them, and saves the state of each shuffle partition in files of its
    own with every batch. Neither takes more than a few tasks per core here. A
    checkpoint keeps the number of partitions that it began with.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    before = {name: spark.conf.get(name) for name in (LISTING_TASKS, SHUFFLE_PARTITIONS)}
    try:
        for name, value in before.items():
            spark.conf.set(name, min(int(value), most))
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def entries(payload_rows: DataFrame) -> DataFrame:
    """One row per payload entry with its file id, raw texts and staged values.

    Staging follows the batch rules: trimmed keys, price read from its text
    (NULL unless a plain number), day-first wall-clock time.
    """
    e = payload_rows.select("file_id", "fetched_at", F.inline("prices"))
    return e.select(
        "file_id",
        "fetched_at",
        *schemas.PRICE_FIELDS,
        trim_spaces("stationcode").alias("station_code"),
        trim_spaces("fueltype").alias("fuel_type"),
        parse_decimal("price", 10, 2).alias("_price"),
        parse_wallclock("lastupdated").alias("last_updated"),
    )


def staged_entries(payload_rows: DataFrame) -> DataFrame:
    """Entries shaped as staged prices (the fetch time stands in for the load time)."""
    return entries(payload_rows).select(
        "station_code",
        "fuel_type",
        F.col("_price").alias("price"),
        "last_updated",
        F.col("fetched_at").alias("loaded_at"),
    )


def daily_store(spark: SparkSession, path: str) -> DatePartitionedStore:
    """The daily table as a store partitioned by price date."""
    return DatePartitionedStore(spark, path, "station_code", "price_date", daily_mod.DAILY_SCHEMA)


def _latest_of(rows: DataFrame) -> DataFrame:
    attrs = [c for c in daily_mod.DAILY_COLUMNS if c not in ("station_code", "fuel_type", "price_date")]
    values = [a for a in attrs if a not in ("last_updated", "price")]
    out = latest_per_key(rows, daily_mod.DAILY_KEY, ["last_updated", "price"], values)
    return out.select(*daily_mod.DAILY_COLUMNS)


def fuel_day_summary(daily: DataFrame) -> DataFrame:
    """Stations and price range per day and fuel code of the daily table."""
    return daily.groupBy("price_date", "fuel_type").agg(
        F.count_distinct("station_code").alias("station_count"),
        mean_half_up("price_per_litre_aud", 3).alias("avg_price"),
        F.min("price_per_litre_aud").alias("lowest_price"),
        F.max("price_per_litre_aud").alias("highest_price"),
    )


def summary_table(spark: SparkSession, path: str) -> DatePartitionedStore:
    """The per-day fuel summary as a store partitioned by price date."""
    schema = fuel_day_summary(spark.createDataFrame([], daily_mod.DAILY_SCHEMA)).schema
    return DatePartitionedStore(spark, path, "fuel_type", "price_date", schema)


def ingest_price_deltas(
    spark: SparkSession,
    landing: str,
    stations: DataFrame,
    daily_path: str,
    checkpoint: str,
    summary_path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fold every landed change-feed file into the daily table, restartably.

    ``stations`` is the staged station list used to accept codes. Runs
    until the files present now are processed (``availableNow``) and
    returns the daily table read back.
    """
    store = daily_store(spark, daily_path)
    summary_store = summary_table(spark, summary_path) if summary_path else None

    def fold(batch: DataFrame, epoch_id: int) -> None:
        daily_rows = daily_mod.daily_prices(staged_entries(batch), stations)
        touched = store.merge(daily_rows, lambda existing, new: _latest_of(existing.unionByName(new)))
        if summary_store is not None and touched:
            days = store.read().where(F.col("price_date").isin(touched))
            summary_store.replace_dates(fuel_day_summary(days))

    _process_landed(delta_files(spark, landing, files_per_batch).writeStream.foreachBatch(fold), spark, checkpoint)
    return store.read()


def _ensure_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Write an empty table where there is none, which a feed without files leaves as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(table)


def stream_current_prices(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Latest valid price per station code and fuel, kept in the state store.

    The maximum of (time, price) per key is order-independent, so late files
    never replace a newer price. Each trigger writes the full current table.
    """
    valid = staged_entries(delta_files(spark, landing, files_per_batch)).where(
        (F.col("price") > 0) & F.col("last_updated").isNotNull()
    )
    state = valid.groupBy("station_code", "fuel_type").agg(
        F.max(F.struct("last_updated", "price")).alias("_latest")
    )

    current = state.select(
        "station_code",
        "fuel_type",
        F.col("_latest.price").alias("price"),
        cents_to_dollars("_latest.price").alias("price_per_litre_aud"),
        F.col("_latest.last_updated").alias("last_updated"),
    )
    _ensure_table(spark, table, current.schema)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _process_landed(current.writeStream.outputMode("complete").foreachBatch(publish), spark, checkpoint)
    return spark.read.parquet(table)


def stream_price_changes(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Each distinct entry once, with the first file holding it and how many files do.

    An entry repeated inside one file is collapsed before counting, so the
    count is of files; both aggregates are order-independent and live in the
    state store across restarts. Entries are compared as text, which Spark
    hashes, while it would compare each structure with all others of its file.
    """
    # A missing entry is one without any value.
    texts = F.transform("prices", lambda p: F.coalesce(F.to_json(p), F.lit("{}")))
    files = delta_files(spark, landing, files_per_batch).select(
        "file_id", F.explode(F.array_distinct(texts)).alias("_text")
    )
    per_entry = files.select("file_id", F.from_json("_text", schemas.PRICE_ENTRY).alias("_entry")).select("file_id", "_entry.*")
    per_entry = per_entry.groupBy(*schemas.PRICE_FIELDS).agg(
        F.min("file_id").alias("first_file_id"), F.count(F.lit(1)).alias("files")
    )
    _ensure_table(spark, table, per_entry.schema)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _process_landed(per_entry.writeStream.outputMode("complete").foreachBatch(publish), spark, checkpoint)
    return spark.read.parquet(table)


def stream_rejects(
    spark: SparkSession,
    landing: str,
    stations: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append failing change-feed entries, with file and first reason, to a quarantine table."""
    known = (
        stations.where(F.col("station_code").isNotNull())
        .select(F.col("station_code").alias("_known_code"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    e = entries(delta_files(spark, landing, files_per_batch))
    flagged = e.join(known, F.col("station_code") == F.col("_known_code"), "left")
    rejects = flagged.select(
        "file_id", *schemas.PRICE_FIELDS, reject_reason("_price", "last_updated", "_known").alias("reason")
    ).where(F.col("reason").isNotNull())
    _process_landed(rejects.writeStream.format("parquet").option("path", table), spark, checkpoint)
    return spark.read.schema(rejects.schema).parquet(table)
