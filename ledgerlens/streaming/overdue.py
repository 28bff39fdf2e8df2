"""Alarms for overdue invoices, raised as records arrive.

Invoice records are read in the order in which they were received.  At every
UTC midnight that the stream passes, the day that ended is judged by what had
come by then: an alarm is raised for each regular vendor whose invoice was
overdue on that day.  Any record moves the clock on, so a vendor that sends
nothing new gets its alarm too.

The folder of the job holds three tables, to which each micro-batch adds a
partition of its own: ``deliveries`` sums up the valid records by vendor,
invoice date and day of receipt, ``clock`` has the latest receipt, and
``alarms`` the alarms of the midnights that the batch passed.  A replayed batch
replaces its partitions by equal ones, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import GRAINS, period_index
from ledgerlens.operators.cadence import DEFAULT_STREAKS, start_of
from ledgerlens.operators.validation import conform_invoices
from ledgerlens.schema import VENDOR
from ledgerlens.streaming.store import BATCH, read_batches, write_batch

_VENDOR = T.StructField(VENDOR, T.StringType())
DELIVERY_SCHEMA = T.StructType(
    [
        _VENDOR,
        T.StructField("invoice_date", T.DateType()),
        T.StructField("received_on", T.DateType()),
        T.StructField("first_received_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.TimestampType())])
ALARM_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.StringType()),
        _VENDOR,
        T.StructField("period_start", T.DateType()),
        T.StructField("raised_at", T.TimestampType()),
    ]
)
ALARM_KEY = ["grain", VENDOR, "period_start"]


def _utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def _midnight_after(day: Column) -> Column:
    return F.timestamp_seconds((F.unix_date(day) + 1).cast("long") * 86400)


def _periods(date: str) -> Column:
    """The month and the quarter of a date, as rows of ``grain`` and ``period``."""
    return F.inline(F.array(*(F.struct(F.lit(g).alias("grain"), period_index(F.col(date), g).alias("period")) for g in GRAINS)))


def deliveries(inv: DataFrame) -> DataFrame:
    """Valid invoice records summed up by vendor, invoice date and UTC day of receipt."""
    return inv.groupBy(VENDOR, "invoice_date", _utc_day(F.col("received_at")).alias("received_on")).agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("rows")
    )


def _usual_days(delivered: DataFrame) -> DataFrame:
    """Per vendor, ``steps``: its usual billing day as known from the end of each day on which it changed.

    Counts only grow, so the largest count so far of any day of the month
    belongs to the usual day; of equal counts the smallest day wins.
    """
    day = F.dayofmonth("invoice_date").alias("day")
    counts = delivered.groupBy(VENDOR, "received_on", day).agg(F.sum("rows").alias("rows"))
    so_far = F.sum("rows").over(Window.partitionBy(VENDOR, "day").orderBy("received_on")).alias("so_far")
    by_receipt = Window.partitionBy(VENDOR).orderBy("received_on")
    busiest = F.max(F.struct("so_far", (-F.col("day")).alias("less"))).over(by_receipt)
    known = counts.select(VENDOR, "received_on", "day", so_far).select(VENDOR, "received_on", (-busiest["less"]).alias("usual_day")).distinct()
    changed = F.lag("usual_day").over(by_receipt).eqNullSafe(F.col("usual_day"))
    steps = known.withColumn("same", changed).filter("NOT same").withColumn("until", F.date_sub(F.lead("received_on").over(by_receipt), 1))
    return steps.groupBy(VENDOR).agg(F.collect_list(F.struct("received_on", "until", "usual_day")).alias("steps"))


def first_overdue_days(delivered: DataFrame) -> DataFrame:
    """The first day on which each missed period was overdue, judged by the records received by that day's end.

    A period can count as missed only from the day on which the active periods
    before it are known until the day before its own first invoice comes.
    """
    periods = delivered.select(VENDOR, "received_on", _periods("invoice_date")).groupBy(VENDOR, "grain", "period").agg(F.min("received_on").alias("known"))
    order = Window.partitionBy(VENDOR, "grain").orderBy("period")
    since = F.lit(None).cast("date")
    for grain, streak in DEFAULT_STREAKS.items():
        regular = F.lag("period", streak - 1).over(order) == F.col("period") - (streak - 1)
        since = F.when((F.col("grain") == grain) & regular, F.max("known").over(order.rowsBetween(1 - streak, 0))).otherwise(since)
    came = F.when(F.lead("period").over(order) == F.col("period") + 1, F.lead("known").over(order))
    ended = periods.withColumns({"since": since, "came": came}).filter("since IS NOT NULL")
    awaited = ended.withColumn("period_start", start_of(F.col("period") + 1))
    awaited = awaited.withColumn("until", F.least(F.date_sub("came", 1), F.last_day("period_start"))).filter("since <= until AND period_start <= until")

    def first_day(step: Column) -> Column:
        due = F.date_add("period_start", step["usual_day"] - 1)
        day = F.greatest(F.col("since"), step["received_on"], due)
        return F.when(day <= F.least(F.col("until"), step["until"]), day)

    found = awaited.join(_usual_days(delivered), VENDOR).withColumn("day", F.array_min(F.transform("steps", first_day)))
    return found.filter("day IS NOT NULL").select(*ALARM_KEY, "day")


def start_overdue_alarms(invoices: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Raise an alarm at the first midnight after a regular vendor's invoice is overdue.

    ``invoices`` must come in order of ``received_at``: no later micro-batch may hold
    a record received before one of an earlier batch.  The summed-up deliveries
    are read only by micro-batches that pass a midnight.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            write_batch(deliveries(conform_invoices(batch)), f"{store_dir}/deliveries", batch_id)
            write_batch(batch.agg(F.max("received_at").alias("latest")), f"{store_dir}/clock", batch_id)
        finally:
            batch.unpersist()
        earlier = F.when(F.col(BATCH) < batch_id, F.col("latest"))
        clock = read_batches(spark, f"{store_dir}/clock", CLOCK_SCHEMA).filter(F.col(BATCH) <= batch_id)
        first, end = clock.agg(_utc_day(F.max(earlier)), _utc_day(F.max("latest"))).first()
        if first is not None and first == end:
            return
        seen = read_batches(spark, f"{store_dir}/deliveries", DELIVERY_SCHEMA).filter(F.col(BATCH) <= batch_id)
        # The first batch judges all days before its latest receipt.
        judged = (F.col("day") < F.lit(end).cast("date")) & (F.lit(first is None) | (F.col("day") >= F.lit(first).cast("date")))
        raised = first_overdue_days(seen).filter(judged).select(*ALARM_KEY, _midnight_after(F.col("day")).alias("raised_at"))
        write_batch(raised, f"{store_dir}/alarms", batch_id)

    writer = invoices.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_overdue_alarms(spark: SparkSession, store_dir: str) -> DataFrame:
    """All alarms so far, each with the instant at which the invoice came after all (``cleared_at``)."""
    raised = read_batches(spark, f"{store_dir}/alarms", ALARM_SCHEMA).groupBy(*ALARM_KEY).agg(F.min("raised_at").alias("raised_at"))
    seen = read_batches(spark, f"{store_dir}/deliveries", DELIVERY_SCHEMA)
    came = seen.select(VENDOR, "first_received_at", _periods("invoice_date")).select(
        "grain", VENDOR, start_of(F.col("period")).alias("period_start"), "first_received_at"
    )
    after = F.when(F.col("first_received_at") >= F.col("raised_at"), F.col("first_received_at"))
    return raised.join(came, ALARM_KEY, "left").groupBy(*ALARM_KEY, "raised_at").agg(F.min(after).alias("cleared_at"))
