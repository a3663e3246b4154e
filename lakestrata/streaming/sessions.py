"""Work sessions of the platform's users, kept up to date while audit events stream in.

A session is a run of a user's events in which each follows the one before by at
most 30 minutes. Events often arrive hours late, and may then lengthen a session
or join two. So what is kept are not sessions but what they consist of: counts
per user, half hour and object, which can only be added to. All events of one
half hour belong to the same session, so the sessions follow from one short row
per half hour, also for a user with very many events.

Each micro-batch writes its counts under its batch id, replacing any earlier
attempt of the same batch, so a stop neither loses nor doubles events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakestrata.sources.exports import EXPORT_SCHEMAS

#: The longest pause within a session. Half hours are cut by it, so it must stay at 30 minutes.
PAUSE = "INTERVAL '30' MINUTE"
FAILED_STATUS = 400
PARTIAL_SCHEMA = (
    "user_name string, half_hour bigint, object_name string, events bigint, failed_events bigint, first_event timestamp_ntz, last_event timestamp_ntz"
)


def event_counts(events: DataFrame) -> DataFrame:
    """Audit events summed up per user, half hour and object."""
    time = F.col("event_time")
    half_hour = F.datediff(F.to_date(time), F.lit("1970-01-01")) * 48 + F.hour(time) * 2 + F.floor(F.minute(time) / 30)
    return events.groupBy("user_name", half_hour.cast("bigint").alias("half_hour"), "object_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("status_code") >= FAILED_STATUS).alias("failed_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def start_session_counts(spark: SparkSession, events_dir: str, counts_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start counting the audit events of new Parquet files in ``events_dir``; stops when caught up."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS["audit_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        event_counts(batch).write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    return reader.parquet(events_dir).writeStream.foreachBatch(write_counts).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def work_sessions(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The sessions as of the last batch: first and last event, events, failed events and distinct objects of each."""
    try:
        counts = spark.read.schema(PARTIAL_SCHEMA).parquet(counts_dir)
    except AnalysisException:
        counts = spark.createDataFrame([], PARTIAL_SCHEMA)
    half_hours = counts.groupBy("user_name", "half_hour").agg(F.min("first_event").alias("begin"), F.max("last_event").alias("end"))
    by_time = Window.partitionBy("user_name").orderBy("half_hour")
    opens = F.lag("end").over(by_time).isNull() | (F.col("begin") > F.lag("end").over(by_time) + F.expr(PAUSE))
    marked = half_hours.withColumn("opened", F.when(opens, F.col("begin")))
    starts = marked.select(F.col("user_name").alias("user"), F.col("half_hour").alias("slot"), F.max("opened").over(by_time).alias("session_start"))
    same = F.col("user_name").eqNullSafe(F.col("user")) & (F.col("half_hour") == F.col("slot"))
    return counts.join(starts, same).groupBy("user_name", "session_start").agg(
        F.max("last_event").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("failed_events").cast("bigint").alias("failed_events"),
        F.count_distinct("object_name").alias("objects"),
    )
