"""Web captures that only say "not modified", resolved to the response they refer to.

A crawler that asks again for an unchanged page gets status 304 and no body.  Such
a revisit is joined, as of its time, to the latest earlier full response of the
same canonical URL.  If their validators agree, it takes over that response's
body, and its headers are the response's updated by those that a 304 may update.

The as-of join needs no task that holds all captures of a URL.  Captures are
range-partitioned by URL and time and stored; a window finds the response within
the partition, and what a URL leaves to later partitions is passed on in a table
of two rows a partition at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.llm.columns import let
from stockpareto.session import materialize

TRACKING = r"^(utm_[^=]*|fbclid|gclid|msclkid|mc_cid|mc_eid|sessionid|phpsessid)(=|$)"
#: Headers that a 304 never updates: they describe its own connection or the missing body.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host and path as one key: without scheme, ``www.``, default port, fragment, last slash and tracking parameters.

    Other parameters are sorted.  Null or blank URLs have no key.
    """
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    given = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(given, lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))), "&")
    return F.when(rest != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _entries(headers: Column) -> Column:
    """Headers as (name, value) with lower-case names; of a repeated name, the first one."""
    named = F.transform(F.map_entries(headers), lambda h: F.struct(
        F.lower(F.trim(h["key"])).alias("name"), F.trim(h["value"]).alias("value")))
    return F.coalesce(let(named, lambda all_: F.filter(all_, lambda h, k: (
        F.array_position(F.transform(all_, lambda x: x["name"]), h["name"]) == k + 1))),
        F.array().cast("array<struct<name:string,value:string>>"))


def _value(entries: Column, name: str) -> Column:
    return F.get(F.filter(entries, lambda h: h["name"] == name), F.lit(0))["value"]


def _agree(own: Column, full: Column, digest: Column, full_digest: Column) -> Column:
    """Whether a revisit's strongest validator has the response's value; without any, there is nothing to contradict."""
    def tag(entries: Column) -> Column:
        return F.regexp_replace(_value(entries, "etag"), "^W/", "")

    same = F.when(tag(own).isNotNull(), tag(own) == tag(full))
    same = same.when(_value(own, "last-modified").isNotNull(), _value(own, "last-modified") == _value(full, "last-modified"))
    return F.coalesce(same.when(digest.isNotNull(), digest == full_digest).otherwise(True), F.lit(False))


def _latest_full(captures: DataFrame) -> DataFrame:
    """Adds ``full``: the latest earlier full response of the same ``key``, by ``time`` and then ``id``."""
    partitions = max(1, int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = materialize(captures.repartitionByRange(partitions, "key", "time", "id")
                         .withColumn("part", F.spark_partition_id()), "captures")
    own = F.when(F.col("is_full") & F.col("time").isNotNull(), F.struct("time", "id", "digest", "headers"))
    earlier = Window.partitionBy("part", "key").orderBy("time", "id").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first and last key of a partition can go on in another one.
    edges = placed.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    left = (placed.join(F.broadcast(edges), "part").filter("key = low OR key = high")
            .groupBy("part", "key").agg(F.max(own).alias("last")))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    passed = left.select("part", "key", F.last("last", ignorenulls=True).over(before).alias("passed"))
    return (placed.withColumn("full", F.last(own, ignorenulls=True).over(earlier))
            .join(F.broadcast(passed), ["part", "key"], "left")
            .withColumn("full", F.when(F.col("time").isNotNull(), F.coalesce("full", "passed"))).drop("part", "passed"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture: ``record_id``, ``outcome``, ``body_record_id``, ``digest`` and ``headers``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (a map) and
    ``digest`` of the body; other columns are ignored.  The outcome is ``full`` for any
    status but 304, else ``resolved``, ``mismatch`` (validators differ) or ``missing`` (no
    earlier full response).  Only captures of status 200 are referred to.  Captures of
    one time are ordered by id.  A revisit without URL or time is missing, and a
    response without time is never referred to.
    """
    rows = captures.select(
        F.col("record_id").alias("id"), canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("time"),
        "status", F.coalesce(F.col("status") == 200, F.lit(False)).alias("is_full"), "digest",
        _entries(F.col("headers")).alias("headers"))
    revisit = F.coalesce(F.col("status") == 304, F.lit(False))
    full = F.when(revisit & F.col("key").isNotNull(), F.col("full"))
    found = _latest_full(rows).withColumn("full", full)
    outcome = (F.when(~revisit, "full").when(F.col("full").isNull(), "missing")
               .when(_agree(F.col("headers"), F.col("full.headers"), F.col("digest"), F.col("full.digest")), "resolved")
               .otherwise("mismatch"))
    updates = F.filter("headers", lambda h: ~h["name"].isin(*KEPT_HEADERS))
    merged = let(updates, lambda new: F.concat(F.filter("full.headers", lambda h: ~F.coalesce(F.array_contains(
        F.transform(new, lambda x: x["name"]), h["name"]), F.lit(False))), new))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias("record_id"), "outcome",
        F.when(resolved, F.col("full.id")).when(F.col("outcome") == "full", F.col("id")).alias("body_record_id"),
        F.when(resolved, F.col("full.digest")).otherwise(F.col("digest")).alias("digest"),
        F.map_from_entries(F.when(resolved, merged).otherwise(F.col("headers"))).alias("headers"))
