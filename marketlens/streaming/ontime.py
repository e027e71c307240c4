"""On-time delivery kept current as orders arrive.

Orders are read as a stream of files.  The stream remembers the ids it has
counted, so an order that arrives again - at once or much later - counts once, and
it sets no watermark, so none is too late.  Both that memory and the counts lie in
the stream's checkpoint, with the files already read: a monitor that is stopped and
started again goes on where it was.  For very many orders keep the memory on disk,
by setting ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.

After each batch the whole table of rates, one row per week and state, is written
as a new version, so a batch that is repeated after a failure replaces its own
result and readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.exprs import ratio
from marketlens.schemas import ORDERS
from marketlens.sources.versions import latest_version, mark_complete, new_version

TARGET_PERCENT = 95
RATES = (
    "purchase_week date, customer_state string, delivered_orders long, on_time_orders long, "
    "on_time_pct decimal(10,1), meets_target boolean"
)


def weekly_on_time_rates(orders: DataFrame, customers: DataFrame, target: int = TARGET_PERCENT) -> DataFrame:
    """Per week of purchase and buyer state: delivered orders, those on time, their rate and whether it meets the target.

    Works on a table and on a stream of orders.  Repeated orders count once; orders
    without a buyer record are left out.
    """
    delivered = orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    week = F.trunc("order_purchase_timestamp", "week")
    on_time = F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    once = delivered.select("order_id", "customer_id", week.alias("purchase_week"), on_time.alias("on_time")).dropDuplicates(["order_id"])
    counts = once.join(customers.select("customer_id", "customer_state"), "customer_id").groupBy("purchase_week", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("on_time").alias("on_time_orders")
    )
    return counts.select(
        "*",
        ratio("on_time_orders * 100", "delivered_orders", 1).alias("on_time_pct"),
        (F.col("on_time_orders") * 100 >= F.col("delivered_orders") * target).alias("meets_target"),
    )


def start_monitor(
    spark: SparkSession, orders: str, customers: DataFrame, out: str, files_per_batch: int | None = None, follow: bool = False
) -> StreamingQuery:
    """Start the monitor over the order files at path ``orders``; state and results go to ``out``.

    It ends when it has read the files that are there, or, with ``follow``, goes on
    as new ones arrive.
    """
    files = spark.readStream.schema(ORDERS.schema)
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)

    def save(rates: DataFrame, batch: int) -> None:
        version = new_version(f"{out}/rates", f"batch{batch}")
        # Only the finished rates come together in one task, not the work and state that lead to them.
        rates.repartition(1).write.parquet(version)
        mark_complete(spark, version)

    writer = weekly_on_time_rates(files.parquet(orders), customers).writeStream.outputMode("complete").foreachBatch(save)
    writer = writer.option("checkpointLocation", f"{out}/checkpoint")
    return (writer if follow else writer.trigger(availableNow=True)).start()


def current_rates(spark: SparkSession, out: str) -> DataFrame:
    """The rates as of the last finished batch; no rows before the first."""
    version = latest_version(spark, f"{out}/rates")
    return spark.read.schema(RATES).parquet(version) if version else spark.createDataFrame([], RATES)
