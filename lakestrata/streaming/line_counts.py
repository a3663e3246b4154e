"""Running line and order counts per order date and channel, updated as landing files stream in.

Each micro-batch (by default one landing file) is reduced to partial counts
per ``(dt, channel, order_id)`` and written under its batch id, replacing any
earlier attempt of the same batch, so a replay after a stop never double
counts. The current totals are a small aggregation over those partial rows;
an order seen in several files still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakestrata.streaming.ingest import read_landing_stream

PARTIAL_SCHEMA = "dt string, channel string, order_id bigint, lines bigint"


def start_line_counts(spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start folding new landing files into the partial counts; stops when caught up."""
    lines = read_landing_stream(spark, landing_dir, files_per_batch=files_per_batch)

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("dt", "channel", "order_id").agg(F.count(F.lit(1)).alias("lines"))
        partial.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    return (
        lines.writeStream.foreachBatch(write_partial)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def daily_line_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current totals: raw lines and distinct non-null orders per ``(dt, channel)``, text as landed."""
    try:
        partial = spark.read.parquet(counts_dir)
    except AnalysisException:
        partial = spark.createDataFrame([], PARTIAL_SCHEMA)
    return partial.groupBy("dt", "channel").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )
