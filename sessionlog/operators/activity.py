"""When sessions were active, how long users stayed with what they opened, and what they newly open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.functions import columns as C
from sessionlog.operators.fill import forward_fill
from sessionlog.plans.storage import write_table

DAY = 86_400


def peak_concurrent_sessions(parsed: DataFrame) -> DataFrame:
    """Per day, the largest number of sessions active in the same second, and the first such second.

    A session is active from its first to its last timed event. Each adds one where it starts and takes one away
    after it ends; these changes are summed for each second, so what is left grows with the calendar, not with the
    sessions. A running sum over each day gives the sessions active, and the sums of earlier days those that were open
    when it began. Output: ``day, peak_sessions, peak_time``; days without any active session have no row.
    """
    timed = parsed.where((F.col("event_type") != "") & F.col("event_time").isNotNull())
    active = timed.groupBy("file_no").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    moves = F.array(
        F.struct(C.wall_seconds("first").alias("at"), F.lit(1).alias("change")),
        F.struct((C.wall_seconds("last") + 1).alias("at"), F.lit(-1).alias("change")),
    )
    changes = active.select(F.explode(moves).alias("m")).groupBy("m.at").agg(F.sum("m.change").alias("change"))
    changes = write_table(
        changes.select(F.floor(F.col("at") / DAY).alias("_day"), F.pmod("at", F.lit(DAY)).alias("_second"), "change"),
        "session_changes",
    )
    # One row for each day of the calendar: a bounded window.
    calendar = changes.agg(F.min("_day").alias("low"), F.max("_day").alias("high")).where("low IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("low", "high")).alias("_day"))
    net = calendar.join(changes.groupBy("_day").agg(F.sum("change").alias("net")), on="_day", how="left")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    open_before = net.select("_day", F.lit(0).cast("long").alias("_second"), F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("change"))
    seconds = changes.unionByName(open_before).groupBy("_day", "_second").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("_day").orderBy("_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_once = seconds.select("_day", "_second", F.sum("change").over(running).alias("sessions"))
    peaks = at_once.groupBy("_day").agg(F.max(F.struct("sessions", (-F.col("_second")).alias("before"))).alias("peak"))
    day = F.date_from_unix_date(F.col("_day").cast("int"))
    return peaks.where("peak.sessions > 0").select(
        day.alias("day"), F.col("peak.sessions").alias("peak_sessions"),
        (day.cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.before"))).alias("peak_time"),
    )


def next_event_times(parsed: DataFrame, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """Open lines with ``next_time``, the time of the next event of their session (NULL: none, or it has no time).

    The order is turned round, so that the next event is the latest earlier one: every event tells its time at its place,
    each open asks just before its own, and the bounded forward fill hands on what was told last.
    """
    events = parsed.where(F.col("event_type") != "")
    roles = F.when(F.col("event_type") == "DOC_OPEN", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = events.select("file_no", "line_no", "event_time", "document_ids", F.explode(roles).alias("_asks")).select(
        "file_no", "_asks", "event_time",
        F.when(F.col("_asks") == 1, F.col("document_ids")).alias("document_ids"),
        (-2 * F.col("line_no") - F.col("_asks")).alias("_place"),
        F.when(F.col("_asks") == 0, F.struct(F.col("event_time").alias("time"))).alias("_next"),
    )
    if ranges is not None:
        ranges = [(-2 * high - 1, -2 * low) for low, high in ranges]
    told = forward_fill(rows, ["_next"], ["_place"], scope=["file_no"], ranges=ranges)
    return told.where("_asks = 1").select("file_no", "document_ids", "event_time", F.col("_next.time").alias("next_time"))


def document_dwell(parsed: DataFrame, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """Per document, opens followed by a timed event, and the mean and median seconds until it.

    Opens are counted for each document and number of seconds first; the exact median is taken from these counts.
    """
    opens = next_event_times(parsed, ranges).select(
        F.explode(F.array_distinct(C.nonempty_ids())).alias("document_id"),
        (C.wall_seconds("next_time") - C.wall_seconds("event_time")).alias("seconds"),
    )
    counts = opens.where("seconds >= 0").groupBy("document_id", "seconds").agg(F.count(F.lit(1)).alias("n"))
    total: Column = F.sum("n")
    return counts.groupBy("document_id").agg(
        total.alias("opens"),
        (F.sum(F.col("seconds") * F.col("n")) / total).alias("mean_seconds"),
        F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"),
    )


def longest_daily_silence(parsed: DataFrame) -> DataFrame:
    """Per day, the longest time that starts on it in which no session logged anything (ties: the earliest).

    Events are reduced to different seconds first, so a window holds one day's seconds at most; the last one of a day
    looks ahead to the first one of the next day that has any. The last second of the log starts no silence.
    """
    timed = parsed.where((F.col("event_type") != "") & F.col("event_time").isNotNull())
    seconds = write_table(timed.select("event_time", F.to_date("event_time").alias("day")).distinct(), "active_seconds")
    days = seconds.groupBy("day").agg(F.min("event_time").alias("_first"))
    # One row for each day of the calendar: a bounded window.
    days = days.select("day", F.lead("_first").over(Window.orderBy("day")).alias("_next_day"))
    later = F.lead("event_time").over(Window.partitionBy("day").orderBy("event_time"))
    silences = seconds.select("day", "event_time", later.alias("_later")).join(days, on="day").select(
        "day", F.col("event_time").alias("silence_start"), F.coalesce("_later", "_next_day").alias("silence_end")
    )
    lasting = C.wall_seconds("silence_end") - C.wall_seconds("silence_start")
    longest = silences.where("silence_end IS NOT NULL").groupBy("day").agg(
        F.min_by(F.struct("silence_start", "silence_end", lasting.alias("seconds")), F.struct(-lasting, "silence_start")).alias("s")
    )
    return longest.select("day", "s.*")


def trending_documents(daily_opens: DataFrame, days: int = 7, most: int = 20) -> DataFrame:
    """Per day, the `most` documents whose opens rose most above their daily average of the `days` before.

    ``daily_opens`` has ``document_id, opening_date, opens``; a day without a row counts as 0. The first `days` days of the
    log have no whole past and are left out. Ties share a rank and all of them stay. Rises are compared as whole numbers,
    and every task keeps only its own leading documents of a day before the shuffle.
    """
    dated = write_table(daily_opens.where("opening_date IS NOT NULL"), "daily_opens")
    past = Window.partitionBy("document_id").orderBy(F.unix_date("opening_date")).rangeBetween(-days, -1)
    opens = dated.select("opening_date", "document_id", "opens", F.coalesce(F.sum("opens").over(past), F.lit(0)).alias("previous_opens"))
    begin = dated.agg(F.min("opening_date")).scalar()
    rise = F.col("opens") * days - F.col("previous_opens")
    rising = opens.where((F.date_diff("opening_date", begin) >= days) & (rise > 0))
    rank = F.rank().over(Window.partitionBy("opening_date").orderBy(rise.desc()))
    return rising.withColumn("rank", rank).where(F.col("rank") <= most).withColumn("rank", F.col("rank").cast("long"))
