"""Per-host views: inventory enrichment, profiles and change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.functions.text import first_non_blank, fold, non_blank
from patchscope.operators.ranking import row_numbers

CHANGE_KEY = ["file", "sheet", "row_no"]


def only_hosts(rows: DataFrame, column: str, hosts: list[str] | None) -> DataFrame:
    """Rows whose ``column`` is one of ``hosts`` in any letter case; all rows for None."""
    return rows if hosts is None else rows.where(F.lower(column).isin([name.lower() for name in hosts]))


def join_inventory(full: DataFrame, servers: DataFrame) -> DataFrame:
    """Left join of CMDB rows to server rows on lower-cased name and equal environment.

    Repeated inventory rows fan out; unmatched CMDB rows keep NULL inventory
    columns. The inventory grows with the fleet and is far larger than Spark
    expects from the compressed files, so it is merged, not sent whole to every task.
    """
    inv = servers.select(
        F.col("file").alias("server_file"), F.col("row_no").alias("server_row_no"),
        F.lower("primary_hostname").alias("_host"), F.col("environment").alias("_env"),
        F.col("psu_version").alias("oracle_psu"), F.col("start_time").alias("oracle_start"),
        F.col("end_time").alias("oracle_end"), F.col("observation").alias("oracle_observation"),
        F.col("primary_contact").alias("oracle_contact"), F.col("responsible_team").alias("oracle_team"),
        F.col("standby_hostname").alias("oracle_standby"))
    cond = (F.lower(full["hostname"]) == inv["_host"]) & (full["environment"] == inv["_env"])
    return full.join(inv.hint("merge"), cond, "left").drop("_host", "_env")


def host_fallbacks(enriched: DataFrame) -> DataFrame:
    """First non-blank IP, patch level and contact, and a window needing both ends."""
    window = F.when(non_blank("oracle_start") & non_blank("oracle_end"),
                    F.concat(F.col("oracle_start"), F.lit(" - "), F.col("oracle_end"))).otherwise(F.lit(""))
    return enriched.select(
        "file", "source_sheet", "row_no", "server_file", "server_row_no", "hostname",
        first_non_blank("ip_service", "ip_backup").alias("ip"),
        first_non_blank("oracle_psu", "db_version").alias("psu"),
        first_non_blank("oracle_contact", "primary_contact").alias("contact"),
        window.alias("window"))


def host_profiles(enriched: DataFrame, servers: DataFrame) -> DataFrame:
    """One profile per known host: its first enriched CMDB row, else its first inventory row."""
    unmatched_last = F.when(F.col("server_row_no").isNull(), F.lit(1)).otherwise(F.lit(0))
    cmdb_first = F.min(F.struct(
        "file", "sheet_rank", "row_no", unmatched_last.alias("_u"), "server_row_no", "server_file",
        "hostname", "environment", "db_type", "status", "oracle_psu", "oracle_team", "oracle_standby")).alias("p")
    from_cmdb = (enriched.where(F.col("hostname") != "")
                 .groupBy(F.lower("hostname").alias("host_key")).agg(cmdb_first)
                 .select("host_key", "p.hostname", "p.environment", "p.db_type", "p.status", "p.oracle_psu",
                         "p.oracle_team", "p.oracle_standby", F.lit("CMDB Full").alias("source")))
    inv_first = F.min(F.struct("file", "row_no", "primary_hostname", "environment", "psu_version",
                               "responsible_team")).alias("p")
    from_inventory = (servers.where(F.col("primary_hostname") != "")
                      .groupBy(F.lower("primary_hostname").alias("host_key")).agg(inv_first)
                      .join(from_cmdb.select("host_key").hint("merge"), "host_key", "left_anti")
                      .select("host_key", F.col("p.primary_hostname").alias("hostname"), "p.environment",
                              F.lit("Oracle").alias("db_type"), F.lit("In Inventory Only").alias("status"),
                              F.col("p.psu_version").alias("oracle_psu"),
                              F.col("p.responsible_team").alias("oracle_team"),
                              F.lit(None).cast("string").alias("oracle_standby"),
                              F.lit("Inventory Only").alias("source")))
    return from_cmdb.unionByName(from_inventory)


#: Length of the pieces by which host names are looked up in texts.
PIECE = 4


def _pieces(text: Column, lengths: list[int]) -> Column:
    """All substrings of the given lengths; those at the end may be shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(text, i, F.lit(n)) for n in lengths])))


def mentions(texts: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """Rows of ``texts`` with each ``host_key`` of ``names`` that one of ``columns`` contains, ignoring case.

    A plain ``contains`` join would compare every name with every text. Here each
    name is listed under the rarest of its short pieces only, so that pieces which
    many names share, such as a site's prefix, lead nowhere. The pieces of a text
    find the names that it may contain, and only those are looked for in it.
    Equal texts are cut into pieces once.

    Texts, names and their pieces are far larger than Spark expects from the compressed
    files, so the joins name their method; else it may send them whole to every task.
    """
    names = names.select("host_key").where(F.length("host_key") > 0).distinct().withColumn("_name", fold("host_key"))
    # At most PIECE values; names shorter than a piece are rare, but texts must then be cut that short too.
    lengths = sorted(r[0] for r in names.select(F.least(F.length("_name"), F.lit(PIECE))).distinct().collect())
    if not lengths:
        return texts.select("*", F.lit("").alias("host_key")).where("false")
    parts = names.select("host_key", F.length("_name").alias("_n"), F.explode(_pieces(F.col("_name"), [PIECE])).alias("piece"))
    parts = parts.where(F.length("piece") == F.least("_n", F.lit(PIECE))).distinct()
    shared = parts.groupBy("piece").agg(F.count(F.lit(1)).alias("_names"))
    index = (parts.join(shared.hint("merge"), "piece").groupBy("host_key").agg(F.min(F.struct("_names", "piece"))["piece"].alias("piece")))

    texts = texts.withColumn("_texts", F.array(*[F.coalesce(fold(c), F.lit("")) for c in columns]))
    texts = texts.withColumn("_id", F.xxhash64("_texts"))
    cut = texts.select("_id", F.explode("_texts").alias("_text")).distinct()
    found = (cut.select("_id", F.explode(F.array_distinct(_pieces(F.col("_text"), lengths))).alias("piece"))
             .join(index.hint("merge"), "piece").select("_id", "host_key").distinct())
    held = F.exists("_texts", lambda text: text.contains(fold("host_key")))
    return texts.join(found.hint("merge"), "_id").where(held).drop("_id", "_texts")


def change_mentions(changes: DataFrame, host_keys: DataFrame) -> DataFrame:
    """(host_key, change) pairs where the title or observation contains the host, ignoring case."""
    return mentions(changes, ["title", "observation"], host_keys).select("host_key", *CHANGE_KEY, "start_date", "title").distinct()


def rank_history(pairs: DataFrame) -> DataFrame:
    """Rank each host's changes, newest start first (text order), then change key.

    A host named in a large share of all changes must not become one task, so
    the rank comes from the skew-safe global numbering rather than a window
    partitioned by host.
    """
    ranked = row_numbers(pairs, [F.col("start_date").desc(), *CHANGE_KEY], group="host_key", name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def folded_host_keys(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column) != "").select(fold(F.lower(column)).alias("host_key")).distinct()
