"""Watchlist and ignore-list maintenance as set operations over an edit log.

Edits apply per list in (requested_at, edit_id) order. A ticker's state after an edit is the edit's
target state (add: present, remove: absent), so an edit takes effect exactly when its target differs
from the previous edit's target for that ticker, or from initial membership for the first edit.
That is a lag over each (list, ticker) history, which needs no sequential replay.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import clean_ticker
from quotelake.operators.common import sequence_number, small_side
from quotelake.operators.windows import over_rows

# Audit-log action names per list for an effective add and remove.
ACTIONS = {"watchlist": ("enabled", "disabled"), "ignore": ("ignored", "un-ignored")}
EDIT_ORDER = ["requested_at", "edit_id"]


def stored_lists(watchlist: DataFrame | None, ignore: DataFrame | None) -> DataFrame:
    """Both lists as (list_name, position, symbol), exactly as stored."""
    parts = []
    if watchlist is not None:
        parts.append(watchlist.select(F.lit("watchlist").alias("list_name"), "position", "symbol"))
    if ignore is not None:
        parts.append(ignore.select(F.lit("ignore").alias("list_name"), "position", "symbol"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def effective_edits(lists: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit with a non-empty cleaned ticker, marked ``effective`` when it changed its list."""
    e = edits.select("edit_id", "list_name", clean_ticker(F.col("ticker")).alias("ticker"), "action",
                     "requested_at", "source")
    target = F.when(F.col("action") == "add", F.lit(True)).when(F.col("action") == "remove", F.lit(False))
    e = e.withColumn("target", target).filter((F.col("ticker") != "") & F.col("target").isNotNull())
    members = lists.select("list_name", F.col("symbol").alias("ticker"), F.lit(True).alias("member")).distinct()
    e = e.join(members, ["list_name", "ticker"], "left")
    e = e.withColumn("_key", F.concat_ws("\u0000", "list_name", "ticker"))
    e = over_rows(e, "_key", EDIT_ORDER, lambda w: [F.lag("target", 1).over(w).alias("_prev")], halo=1)
    before = F.coalesce(F.col("_prev"), F.coalesce(F.col("member"), F.lit(False)))
    return e.withColumn("effective", F.col("target") != before).drop("_prev", "_key", "member")


def change_log(effective: DataFrame) -> DataFrame:
    """Effective edits with seq 1, 2, ... per list in application order and their logged action."""
    done = effective.filter("effective")
    add_name = F.when(F.col("list_name") == "watchlist", F.lit(ACTIONS["watchlist"][0])).otherwise(F.lit(ACTIONS["ignore"][0]))
    rm_name = F.when(F.col("list_name") == "watchlist", F.lit(ACTIONS["watchlist"][1])).otherwise(F.lit(ACTIONS["ignore"][1]))
    done = done.withColumn("action", F.when(F.col("target"), add_name).otherwise(rm_name))
    seq = sequence_number(done, [F.col(c) for c in EDIT_ORDER], group=["list_name"], name="seq")
    return seq.select("list_name", "seq", "edit_id", "ticker", "action", "requested_at")


def final_lists(lists: DataFrame, effective: DataFrame) -> DataFrame:
    """Each list after all edits: untouched stored entries in stored order, then tickers whose last
    effective edit is an add, in the order those adds took effect; positions from 0."""
    done = effective.filter("effective")
    last = done.groupBy("list_name", "ticker").agg(
        F.max_by(F.struct("target", "requested_at", "edit_id"), F.struct(*EDIT_ORDER)).alias("l"))
    kept = lists.join(last.withColumnRenamed("ticker", "symbol"), ["list_name", "symbol"], "left_anti")
    kept = kept.select("list_name", "symbol", F.lit(0).alias("_g"), F.col("position").cast("long").alias("_a"),
                       F.lit(None).cast("timestamp").alias("_t"), F.lit(None).cast("long").alias("_b"))
    added = last.filter(F.col("l.target")).select(
        "list_name", F.col("ticker").alias("symbol"), F.lit(1).alias("_g"), F.lit(None).cast("long").alias("_a"),
        F.col("l.requested_at").alias("_t"), F.col("l.edit_id").alias("_b"))
    both = kept.unionByName(added)
    order = [F.col("_g"), F.col("_a"), F.col("_t"), F.col("_b")]
    out = sequence_number(both, order, group=["list_name"], name="position", start=0)
    return out.select("list_name", F.col("position").cast("int"), "symbol")


def additions_on(edits: DataFrame, day: date) -> DataFrame:
    """Tickers automatically added to the watchlist on ``day`` (UTC), each once at its first request."""
    e = edits.filter((F.col("source") == "auto") & (F.col("list_name") == "watchlist") & (F.col("action") == "add")
                     & (F.to_date("requested_at") == F.lit(day)))
    e = e.select(clean_ticker(F.col("ticker")).alias("ticker"), "requested_at", "edit_id").filter(F.col("ticker") != "")
    first = e.groupBy("ticker").agg(F.min(F.struct("requested_at", "edit_id")).alias("f"))
    out = sequence_number(first, [F.col("f.requested_at"), F.col("f.edit_id")], name="position", start=0)
    return out.select(F.lit(day).alias("date"), F.col("position").cast("int"), "ticker")


def grow_watchlist(watchlist: DataFrame, trending: DataFrame, top_n: int = 5, min_mentions: int = 10) -> DataFrame:
    """Status of each of the top ``top_n`` trending tickers: below_threshold, already_in_watchlist or
    added. Skipped candidates use up their slots."""
    cands = trending.filter(F.col("rank") <= top_n)
    present = watchlist.select(F.col("symbol").alias("ticker"), F.lit(True).alias("_in")).distinct()
    j = cands.join(small_side(present), "ticker", "left")
    status = (F.when(F.col("mentions") < min_mentions, F.lit("below_threshold"))
              .when(F.col("_in").isNotNull(), F.lit("already_in_watchlist")).otherwise(F.lit("added")))
    return j.select(F.col("rank").cast("int"), "ticker", "mentions", status.alias("status"))


def enlarged_watchlist(watchlist: DataFrame, decisions: DataFrame) -> DataFrame:
    """The stored list followed by the added tickers in rank order; nothing is removed."""
    stored = watchlist.select(F.col("position").cast("long").alias("_a"), F.lit(0).alias("_g"), "symbol")
    added = decisions.filter(F.col("status") == "added").select(
        F.col("rank").cast("long").alias("_a"), F.lit(1).alias("_g"), F.col("ticker").alias("symbol"))
    both = stored.unionByName(added)
    out = sequence_number(both, [F.col("_g"), F.col("_a")], name="position", start=0)
    return out.select(F.col("position").cast("int"), "symbol")


def flag_watchlisted(trending: DataFrame, watchlist: DataFrame, top: int = 20) -> DataFrame:
    present = watchlist.select(F.col("symbol").alias("ticker"), F.lit(True).alias("_in")).distinct()
    j = trending.filter(F.col("rank") <= top).join(small_side(present), "ticker", "left")
    return j.select("ticker", "mentions", F.col("rank").cast("int"), F.col("_in").isNotNull().alias("on_watchlist"))


CHANGE_ORDER = ["changed_at", "by_scan", "number"]


def upkeep_changes(watchlist: DataFrame, edits: DataFrame, trending: DataFrame, top_n: int = 5, min_mentions: int = 10) -> DataFrame:
    """Changes that take effect when user edits and scan results meet the list in time order.

    Both say where a ticker is to be afterwards: an edit on or off the list, a scan's leading ticker on it. So a
    change takes effect if that differs from the ticker's last such target, or from its place on the list before. At equal
    times edits come first, by edit_id, then additions by rank.
    """
    asked = edits.filter((F.col("list_name") == "watchlist") & (F.col("source") == "user") & F.col("action").isin("add", "remove"))
    asked = asked.select(F.col("requested_at").alias("changed_at"), F.lit(0).alias("by_scan"), F.col("edit_id").alias("number"),
                         clean_ticker(F.col("ticker")).alias("ticker"), (F.col("action") == "add").alias("target"),
                         F.lit(None).cast("bigint").alias("mentions")).filter("ticker <> ''")
    leading = trending.filter((F.col("rank") <= top_n) & (F.col("mentions") >= min_mentions)).select(
        F.col("scan_timestamp").alias("changed_at"), F.lit(1).alias("by_scan"), F.col("rank").cast("bigint").alias("number"),
        "ticker", F.lit(True).alias("target"), "mentions")
    rows = over_rows(asked.unionByName(leading), "ticker", CHANGE_ORDER, lambda w: [F.lag("target", 1).over(w).alias("_before")], halo=1)
    members = watchlist.select(F.col("symbol").alias("ticker"), F.lit(True).alias("_member")).distinct()
    before = F.coalesce("_before", "_member", F.lit(False))
    return rows.join(members, "ticker", "left").filter(F.col("target") != before).select(*CHANGE_ORDER, "ticker", "target", "mentions")


def changed_list(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """The list after its changes: untouched entries in their order, then tickers added last, in the order of their additions."""
    last = changes.groupBy("ticker").agg(F.max(F.struct(*CHANGE_ORDER, "target")).alias("c"))
    kept = watchlist.join(last.select(F.col("ticker").alias("symbol")), "symbol", "left_anti").select(
        "symbol", F.struct(F.lit(None).cast("timestamp").alias("changed_at"), F.lit(0).alias("by_scan"),
                           F.col("position").cast("bigint").alias("number")).alias("o"))
    added = last.filter("c.target").select(F.col("ticker").alias("symbol"), F.struct(*[f"c.{c}" for c in CHANGE_ORDER]).alias("o"))
    return sequence_number(kept.unionByName(added), [F.col("o")], name="position", start=0).select(F.col("position").cast("int"), "symbol")


def numbered_changes(changes: DataFrame) -> DataFrame:
    """The list's history: seq, changed_at, ticker, action, source and mentions."""
    out = sequence_number(changes, [F.col(c) for c in CHANGE_ORDER])
    on, off = ACTIONS["watchlist"]
    return out.select("seq", "changed_at", "ticker", F.when(F.col("target"), on).otherwise(off).alias("action"),
                      F.when(F.col("by_scan") == 1, "reddit").otherwise("user").alias("source"), "mentions")
