"""The monthly activity calendar, of one tenant or of all, maintained batch by batch.

New chat messages and bookings arrive as batches of one ``created_at``
calendar day; rows without ``created_at`` form one last batch. Each batch is
reduced to what the calendar needs and stored, so a report never re-reads
old message text:

* message rows become lead-month flag rows (:func:`calendar.lead_month_flags`,
  map-side combined, so a hot lead costs one row per month and task);
* bot bookings are kept as ``(appointment_id, lead_id, created_at)``.

A lead or booking counts in a cell of the calendar from the first batch on in
which it qualifies. With all tenants, a booking counts for each tenant its lead
writes to, from the batch on in which both are known. One pass over the stored
rows finds these first batches, and running sums of their counts give the report
after every batch. The blacklist is applied in that pass, from the rule tables
as they are then, so a rule reaches months and batches already processed.

Every finished batch leaves a record of its rows: how many there were, and the
sum of the hashes of their ids. A batch whose rows no longer fit its record has
got late rows. It is reduced anew and replaces what was stored, so its rows
count once however often that happens.

Layout below ``root`` (a folder on storage the whole cluster shares):

``state/batch=<key>/``
    the reduced rows of one batch, overwritten if the batch is run again;
``blocked/``
    lead ids blacklisted by some rule, rewritten at every start;
``calendars/``
    the calendars to be published, rewritten at every start;
``progress/``
    the calendar as published after each batch together with the batch's record,
    appended in day order, a month of days at once while there is a backlog; late
    rows of all finished batches come first, as one batch. A restart resumes at the first batch without a record, so no batch is
    counted twice or skipped.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FunnelConfig
from ..functions.timecols import month_of, ts_literal
from ..operators import calendar, exclusions, funnel
from ..sources.tables import Tables

# Name of the last batch, holding the rows with no created_at.
UNDATED = "undated"
# A backlog publishes the calendars and records of so many batches in one write.
PUBLISHED_AT_ONCE = 30
STATE = ("kind STRING, tenant_id BIGINT, lead_id BIGINT, month DATE, conv BOOLEAN, conv_r BOOLEAN, bot BOOLEAN, "
         "bot_r BOOLEAN, men BOOLEAN, men_r BOOLEAN, appointment_id BIGINT, "
         "created_at TIMESTAMP_NTZ, batch STRING")


def batch_key(day: date | None) -> str:
    """Folder-safe name of the batch of ``day`` (``None`` for undated rows)."""
    return UNDATED if day is None else "d" + day.strftime("%Y%m%d")


def batch_records(messages: DataFrame, appointments: DataFrame) -> dict[date | None, tuple[int, int]]:
    """For every ``created_at`` day in order, then None for rows without one: number of rows and sum of id hashes.

    There is one entry per calendar day with data, so it stays small whatever the row counts.
    """
    def ids(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.to_date("created_at").alias("day"), F.xxhash64(F.lit(key), key, "lead_id").alias("id"))
    rows = (ids(messages, "message_id").unionByName(ids(appointments, "appointment_id")).groupBy("day")
            .agg(F.count("*").alias("n"), F.sum(F.col("id") % (1 << 31)).alias("ids")).collect())
    return {r["day"]: (r["n"], r["ids"]) for r in sorted(rows, key=lambda r: (r["day"] is None, r["day"] or date.min))}


def _in_batches(days: list[date | None]) -> Column:
    """Whether ``created_at`` lies between the first and the last of the days, or is null if they hold None."""
    ts = F.col("created_at")
    dated = [d for d in days if d is not None]
    found = ts.isNull() if None in days else F.lit(False)
    if dated:
        # A range on the raw column reaches the Parquet scan as pushed filters.
        start, end = (datetime(d.year, d.month, d.day) for d in (min(dated), max(dated)))
        found = found | ((ts >= ts_literal(start)) & (ts < ts_literal(end + timedelta(days=1))))
    return found


def batch_rows(t: Tables, days: list[date | None], cfg: FunnelConfig = DEFAULT_CONFIG,
               tenant_id: int | None = None) -> DataFrame:
    """The reduced calendar rows of some batches: ``kind`` 'm' lead-month flags, 'b' bookings."""
    batch = F.coalesce(F.date_format("created_at", "'d'yyyyMMdd"), F.lit(UNDATED))
    wanted = batch.isin([batch_key(d) for d in days])
    classified = funnel.classify_messages(t.messages.filter(_in_batches(days)), t.projects,
                                          tenant_id, cfg)
    months = (calendar.lead_month_flags(classified.filter(wanted).withColumn("batch", batch),
                                        ["batch", "tenant_id"], cfg).withColumn("kind", F.lit("m")))
    books = (calendar.tenant_bookings(t.appointments.filter(_in_batches(days)), cfg)
             .filter(wanted).withColumn("batch", batch).withColumn("kind", F.lit("b")))
    return months.unionByName(books, allowMissingColumns=True)


def _memberships(state: DataFrame, group: list[str], cfg: FunnelConfig) -> DataFrame:
    """From which batch on a lead or booking counts: group, sort_order, cell, key, lead_id, batch_no."""
    chats = state.filter("kind = 'm'")
    firsts = chats.groupBy(*group, "lead_id", "month").agg(
        *[F.min(F.when(F.col(c), F.col("batch_no"))).alias(c) for c in calendar.LEAD_MONTH_FLAGS])

    def together(flag: str) -> Column:
        """The first batch after which a dated month has both the flag and a bot message."""
        return F.when(F.col("month").isNotNull() & F.col(flag).isNotNull()
                      & F.col("bot").isNotNull(), F.greatest(flag, "bot"))

    def cells(order: int, key: str, month: Column, first: Column, recent: Column) -> list[Column]:
        names = (F.date_format(month, "'m_'yyyy_MM"), F.lit("last_30d"), F.lit("lifetime"))
        return [F.struct(F.lit(order).alias("sort_order"), name.alias("cell"),
                         F.col(key).alias("key"), F.col("lead_id").alias("lead_id"),
                         since.alias("batch_no"))
                for name, since in zip(names, (first, recent, first))]

    firsts = firsts.withColumn("both", together("men")).withColumn("both_r", together("men_r"))
    messages = firsts.select(*group, F.inline(F.array(*[
        x for order, flag in calendar.MESSAGE_METRICS.items()
        for x in cells(order, "lead_id", F.col("month"), F.col(flag), F.col(f"{flag}_r"))])))
    bookings = state.filter("kind = 'b'").select("lead_id", "appointment_id", "created_at", "batch_no")
    if group:
        # A lead that writes to a tenant only later takes its earlier bookings there.
        tenants = chats.groupBy(*group, "lead_id").agg(F.min("batch_no").alias("known"))
        bookings = bookings.join(tenants, "lead_id").withColumn("batch_no", F.greatest("batch_no", "known"))
    number, made = F.col("batch_no"), F.col("created_at")
    recent = F.when(made >= calendar.cutoff(cfg), number)
    bookings = bookings.select(*group, F.inline(F.array(
        *cells(5, "appointment_id", month_of(made), number, recent),
        *cells(6, "lead_id", month_of(made), number, recent))))
    return (messages.unionByName(bookings)
            .filter(F.col("batch_no").isNotNull() & F.col("cell").isin(calendar.cell_names(cfg)))
            .groupBy(*group, "sort_order", "cell", "key", "lead_id").agg(F.min("batch_no").alias("batch_no")))


def calendars(state: DataFrame, batches: DataFrame, first: int, last: int, blocked: DataFrame,
              group: list[str], cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The calendars after the batches number ``first`` to ``last``, from the stored rows of all.

    ``batches`` has batch_no and batch. A metric appears once it counts anything.
    """
    names = calendar.cell_names(cfg)
    members = _memberships(state.join(F.broadcast(batches), "batch"), group, cfg)
    # What was counted before the first calendar goes into it at once.
    added = (members.join(blocked, "lead_id", "left_anti")
             .groupBy(*group, "sort_order", F.greatest("batch_no", F.lit(first)).alias("batch_no"))
             .agg(*[F.count_if(F.col("cell") == c).alias(c) for c in names]))
    rows = (added.groupBy(*group, "sort_order").agg(F.min("batch_no").alias("since"))
            .select(*group, "sort_order", F.explode(F.sequence("since", F.lit(last))).alias("batch_no")))
    # One row per batch for each metric: a window over the days of one metric stays small.
    so_far = Window.partitionBy(*group, "sort_order").orderBy("batch_no")
    label = F.create_map(*[F.lit(x) for pair in calendar.METRICS for x in pair])
    return (rows.join(added, [*group, "sort_order", "batch_no"], "left")
            .select("batch_no", *group, "sort_order", label[F.col("sort_order")].alias("metric"),
                    *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])
            .filter(F.col("lifetime") > 0))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finished_batches(spark: SparkSession, root: str) -> dict[str, tuple[int, int]]:
    """The record of each finished batch, in the order they were first run."""
    progress = _read_or_none(spark, os.path.join(root, "progress"))
    if progress is None:
        return {}
    rows = (progress.filter("batch is not null").groupBy("batch")
            .agg(F.min("published").alias("first"), F.max_by(F.struct("n", "ids"), "published").alias("record"))
            .orderBy("first", "batch").collect())
    return {r["batch"]: tuple(r["record"]) for r in rows}


def run(t: Tables, root: str, cfg: FunnelConfig = DEFAULT_CONFIG,
        max_batches: int | None = None, all_tenants: bool = False) -> DataFrame:
    """Process the batches not yet finished below ``root``; return the latest report.

    ``max_batches`` stops after that many new batches of this call, as a planned
    stop would; calling again resumes at the next batch. Rows that arrived late
    in finished batches are always counted first. Rerunning after the last batch
    reads no old text, but applies the exclusion rules as they are now. With
    ``all_tenants`` the report has the calendar of every tenant.

    All pending batches are reduced by one Spark job that writes one folder per
    day, so a long backfill costs little more than a single day. Reports and
    progress then advance in day order.
    """
    spark = t.spark
    group = ["tenant_id"] if all_tenants else []
    state_dir, blocked_dir, calendars_dir, progress_dir = (
        os.path.join(root, x) for x in ("state", "blocked", "calendars", "progress"))
    exclusions.blocked_lead_ids(t.blocked_leads, t.lead_reviews, t.prospects,
                                t.phone_rules).write.mode("overwrite").parquet(blocked_dir)

    done = finished_batches(spark, root)
    records = batch_records(t.messages, t.appointments)
    new = [d for d in records if batch_key(d) not in done][:max_batches]
    late = [d for d, record in records.items() if done.get(batch_key(d), record) != record]
    if new or late:
        (batch_rows(t, late + new, cfg, None if all_tenants else cfg.tenant_id)
         .repartition("batch").write.partitionBy("batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(state_dir))
    keys = [*done, *map(batch_key, new)]
    if not keys:
        state = spark.createDataFrame([], STATE)
        return calendars(state, spark.createDataFrame([], "batch_no INT, batch STRING"), 1, 1,
                         spark.read.parquet(blocked_dir), group, cfg).drop("batch_no")
    batches = spark.createDataFrame(list(enumerate(keys, 1)), "batch_no INT, batch STRING")
    (calendars(spark.read.schema(STATE).parquet(state_dir), batches, max(1, len(done)), len(keys),
               spark.read.parquet(blocked_dir), group, cfg)
     .write.mode("overwrite").parquet(calendars_dir))
    found = spark.read.parquet(calendars_dir)
    # Each publication holds the calendar after it and the records of the batches it finished.
    steps = ([(len(done), late)] if late else []) + [(len(done) + k, [d]) for k, d in enumerate(new, 1)]
    published = spark.read.parquet(progress_dir).agg(F.max("published")).first()[0] if done else 0
    steps = [(number, *step) for number, step in enumerate(steps, published + 1)]
    for at in range(0, len(steps), PUBLISHED_AT_ONCE):
        some = steps[at:at + PUBLISHED_AT_ONCE]
        numbers = spark.createDataFrame([(n, batch_no) for n, batch_no, _ in some], "published INT, batch_no INT")
        finished = spark.createDataFrame([(n, batch_key(d), *records[d]) for n, _, days in some for d in days],
                                         "published INT, batch STRING, n BIGINT, ids BIGINT")
        (found.join(F.broadcast(numbers), "batch_no").unionByName(finished, allowMissingColumns=True)
         .coalesce(1).write.mode("append").parquet(progress_dir))
    return found.filter(F.col("batch_no") == len(keys)).drop("batch_no")
