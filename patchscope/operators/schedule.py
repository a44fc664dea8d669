"""Time spans of changes: overlaps on the same host, and weekly maintenance windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.functions.dates import WEEKDAY_NAMES, parse_sheet_datetime
from patchscope.functions.rules import classify_status
from patchscope.functions.text import fold, strip
from patchscope.operators.changes import CHANGE_KEY, title_hosts

DAY, WEEK = 86_400, 604_800
#: Time slots of a day, a month, three years and a century: a span takes the finest of which it fills few.
SLOTS = [DAY * 32 ** i for i in range(4)]
CLOCK = "^([01][0-9]|2[0-3]):[0-5][0-9]$"


def seconds(ts: Column | str) -> Column:
    """Seconds since a Monday midnight, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-05 00:00:00").cast("timestamp_ntz"), ts)


def timed_changes(changes: DataFrame) -> DataFrame:
    """Changes that have a valid start before a valid end, as ``start_ts`` and ``end_ts``, and were not cancelled."""
    timed = changes.withColumns({"start_ts": parse_sheet_datetime("start_date"), "end_ts": parse_sheet_datetime("end_date")})
    return timed.where((F.col("start_ts") < F.col("end_ts")) & ~F.coalesce(classify_status("status") == "cancelada", F.lit(False)))


def with_title_hosts(changes: DataFrame) -> DataFrame:
    """A row for each change and host that its title names, in lower case."""
    hosts = title_hosts(changes).select(*CHANGE_KEY, F.lower("host").alias("host_key")).distinct()
    return changes.join(hosts, CHANGE_KEY)


def conflicts(spans: DataFrame) -> DataFrame:
    """Pairs of ``spans`` of one host that overlap, the one that starts first on the left.

    The later start of a pair lies within the earlier span. A span is therefore
    listed under the few time slots that it fills, and looked up from the slot
    in which another starts: a host with very many changes is never compared
    with itself as a whole.
    """
    names = [*CHANGE_KEY, "start_ts", "end_ts"]
    start, end = seconds("start_ts"), seconds("end_ts")
    level = F.least(F.lit(len(SLOTS) - 1), F.size(F.filter(F.array(*[F.lit(s) for s in SLOTS]), lambda s: s * 32 < end - start)))
    size = F.element_at(F.array(*[F.lit(s) for s in SLOTS]), level + 1)
    filled = F.sequence(F.floor(start / size), F.floor((end - 1) / size))
    first = spans.select("host_key", F.struct("start_ts", *CHANGE_KEY, "end_ts").alias("a"), level.alias("level"), F.explode(filled).alias("slot"))
    starts = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(start / s).alias("slot")) for i, s in enumerate(SLOTS)])
    second = (spans.select("host_key", F.struct("start_ts", *CHANGE_KEY, "end_ts").alias("b"), F.explode(starts).alias("at"))
              .select("host_key", "b", "at.level", "at.slot"))
    pairs = first.join(second, ["host_key", "level", "slot"]).where((F.col("a") < F.col("b")) & (F.col("b.start_ts") < F.col("a.end_ts")))
    return pairs.select("host_key", *[f"a.{c}" for c in CHANGE_KEY], *[F.col(f"b.{c}").alias(f"other_{c}") for c in CHANGE_KEY],
                        F.col("b.start_ts").alias("overlap_start"), F.least("a.end_ts", "b.end_ts").alias("overlap_end"))


def server_key(name: Column | str) -> Column:
    """The plain name of an inventory server: without a final replication mark, stripped, in lower case."""
    return F.lower(strip(F.regexp_replace(name, r"\(G\)$", "")))


def open_hours(servers: DataFrame) -> DataFrame:
    """Per host, the times of the week at which one of its windows is open: disjoint ``(start, length)`` seconds."""
    day = F.array_position(F.array(*[F.lit(fold_text) for fold_text in map(str.lower, WEEKDAY_NAMES)]), fold("application_day")) - 1
    clock = lambda c: F.split(c, ":")[0].cast("int") * 3600 + F.split(c, ":")[1].cast("int") * 60
    rows = servers.where(F.col("start_time").rlike(CLOCK) & F.col("end_time").rlike(CLOCK) & (day >= 0))
    length = F.pmod(clock("end_time") - clock("start_time") - 1, F.lit(DAY)) + 1  # equal times are a whole day apart
    rows = rows.select(server_key("primary_hostname").alias("host_key"), (day * DAY + clock("start_time")).alias("start"), length.alias("length"))
    # What reaches into the next week is open at the start of this one as well.
    parts = F.array(F.struct("start", F.least(F.lit(WEEK), F.col("start") + F.col("length")).alias("end")),
                    F.struct(F.lit(0).cast("bigint").alias("start"), (F.col("start") + F.col("length") - WEEK).alias("end")))
    rows = rows.select("host_key", F.explode(parts).alias("p")).where("p.end > p.start").select("host_key", "p.*").distinct()
    before = Window.partitionBy("host_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))).where(F.col("end") > F.col("start"))
    return rows.groupBy("host_key").agg(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"))).alias("hours"))


def seconds_outside(start: Column, end: Column, hours: Column) -> Column:
    """How long a span lies outside weekly ``hours``."""
    def opened(at: Column) -> Column:
        """Open seconds from the first Monday until then."""
        within = lambda h: F.least(h["length"], F.greatest(F.lit(0), F.pmod(at, F.lit(WEEK)) - h["start"]))
        week = F.floor(at / WEEK)
        return F.aggregate(hours, F.lit(0).cast("bigint"), lambda total, h: total + week * h["length"] + within(h))

    return end - start - (opened(end) - opened(start))
