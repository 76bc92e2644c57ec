"""URL filter against dated block lists: each capture is judged by the entries in force when it was fetched.

An entry is a host, or a host and path.  A list is a log of changes that add or
remove entries; the changes become validity intervals, cut at fixed periods.  A
capture asks for its host and the domains above it, each with every leading part of
its path, and matches the intervals of its own period as of its fetch time.  These
questions are many times the captures, so they carry a number in place of the capture.
Some, like the one for a top-level domain, are asked by a large share of all captures;
they are dealt to several tasks, and the intervals they can match to each of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.skew import hot_keys
from reelhouse.session import materialize

PERIOD_SECONDS = 32 * 86_400
ROWS_PER_TASK = 250_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def clean_host(name: Column) -> Column:
    """The host without ASCII capitals and one closing dot; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.translate(name, _CAPITALS, _SMALL), r"\.\z", ""), F.lit(""))


def host(url: Column) -> Column:
    """Host of a URL without user and port, cleaned; NULL if the URL names none."""
    authority = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    return clean_host(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), r":[0-9]*\z", ""))


def path(url: Column) -> Column:
    """Path of a URL, from its first slash up to the query or fragment."""
    return F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)


def domains(name: Column) -> Column:
    """The host itself and every domain above it: a.b.c, b.c, c."""
    parts = F.split(name, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def leading_parts(name: Column, most: Column) -> Column:
    """An empty path and every part of a path that ends before a slash or at its end, up to ``most`` slashes."""
    parts = F.split(name, "/")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), most + 1)),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def validity(changes: DataFrame) -> DataFrame:
    """``list_name, domain, part, valid_from, valid_to`` from ``list_name, entry, action, changed_at``.

    An entry is in force from the change that adds it up to the next change of
    the same list and entry; ``valid_to`` is NULL for the last one.  Entries
    that differ only in capitals of the host, its closing dot or a closing slash
    are one entry.  Of changes at the same time an addition counts.  Changes
    with a NULL or without a host are ignored.
    """
    name = F.regexp_extract("entry", "^[^/]*", 0)
    events = changes.select(
        "list_name", clean_host(name).alias("domain"),
        F.regexp_replace(F.expr("substring(entry, length(regexp_extract(entry, '^[^/]*', 0)) + 1)"), r"/\z", "").alias("part"),
        "changed_at", (F.col("action") == "add").alias("adds"),
    ).dropna().groupBy("list_name", "domain", "part", "changed_at").agg(F.max("adds").alias("adds"))
    following = F.lead("changed_at").over(Window.partitionBy("list_name", "domain", "part").orderBy("changed_at"))
    return events.select("list_name", "domain", "part", F.col("changed_at").alias("valid_from"), "adds",
                         following.alias("valid_to")).where("adds").drop("adds")


def _period(at: Column) -> Column:
    return F.floor(F.unix_timestamp(at) / PERIOD_SECONDS)


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``capture_id, url, fetched_at, lists, keep`` for every distinct capture.

    ``lists`` has the names of the lists with an entry in force that covers the
    URL, sorted; ``keep`` is true if there are none.  A capture without a host or
    fetch time is on no list.  Without changes every capture is kept, without
    captures there are no rows.  Other columns are ignored.
    """
    visits = materialize(captures.select("capture_id", "url", "fetched_at").distinct().withColumn(
        "visit", F.monotonically_increasing_id()))
    periods = visits.agg(F.min(_period(F.col("fetched_at"))), F.max(_period(F.col("fetched_at")))).first()
    first, last = (F.lit(p or 0) for p in periods)
    entries = validity(changes)
    deepest = F.lit(entries.agg(F.max(F.regexp_count("part", F.lit("/")))).first()[0] or 0)
    start = F.greatest(_period(F.col("valid_from")), first)
    end = F.least(F.coalesce(_period(F.col("valid_to")), last), last)
    dated = entries.where(start <= end).select("*", F.explode(F.sequence(start, end)).alias("period"))
    asked = visits.select(
        "visit", "fetched_at", _period(F.col("fetched_at")).alias("period"),
        leading_parts(path(F.col("url")), deepest).alias("parts"), F.explode(domains(host(F.col("url")))).alias("domain"),
    ).select("visit", "fetched_at", "period", "domain", F.explode("parts").alias("part"))
    question = F.struct("domain", "part", "period")
    common = F.broadcast(materialize(hot_keys(asked.select(question.alias("question")), "question", ROWS_PER_TASK)))
    salts = F.coalesce("_salts", F.lit(1))
    asked = asked.join(common, question == F.col("_hot_key"), "left").withColumn("salt", F.pmod("visit", salts).cast("int"))
    dated = dated.join(common, question == F.col("_hot_key"), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    hits = (
        asked.drop("_hot_key", "_salts").join(dated.drop("_hot_key", "_salts"), ["domain", "part", "period", "salt"])
        .where((F.col("fetched_at") >= F.col("valid_from")) & (
            F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .groupBy("visit").agg(F.array_sort(F.collect_set("list_name")).alias("found"))
    )
    lists = F.coalesce("found", F.array().cast("array<string>"))
    return visits.join(hits, "visit", "left").select(
        "capture_id", "url", "fetched_at", lists.alias("lists"), (F.size(lists) == 0).alias("keep"))
