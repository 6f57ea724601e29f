"""Reports for those who run a site: response times, sales funnel, returning visitors, dead links, searches.

All of them take typed hits. A hot URL or client is combined inside each task first, or joined by
rows that Spark may split, so no report gathers one URL's or one client's hits in one place.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import strip_cr
from tallyframe.functions.wallclock import MILLIS_PER_DAY, wall_day, wall_millis, wall_time
from tallyframe.operators.sequence import KeyedSequence
from tallyframe.operators.weblog import hits_in_sessions, with_session_start

PERCENTILES = (50, 95, 99)


def timed_hits(hits: DataFrame, times: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """``file``, ``offset``, ``column`` and ``ms`` of the hits that have a time; copies count once.

    Without ``partitions``, Spark chooses how many tasks share the lines.
    """
    by_line = ([partitions] if partitions else []) + ["file", "offset"]
    # Brought together by line first, neither side needs another shuffle to drop copies and join.
    known = times.where("ms IS NOT NULL").repartition(*by_line).groupBy("file", "offset").agg(F.max("ms").alias("ms"))
    once = hits.select("file", "offset", column).repartition(*by_line).distinct()
    return once.join(known, ["file", "offset"])


def url_response_times(hits: DataFrame, times: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(url, requests, p50_ms, p95_ms, p99_ms, max_ms)`` over hits that have a time.

    ``times`` has ``file``, ``offset`` and ``ms``; copies of a hit or of a time count once. Percentiles
    are exact: the smallest time that at least so many percent of the URL's times do not exceed.
    They come from the number of hits per URL and time, never from a list of all times.
    """
    counts = timed_hits(hits, times, "url", partitions).groupBy("url", "ms").agg(F.count(F.lit(1)).alias("n"))
    by_url = Window.partitionBy("url")
    so_far = F.sum("n").over(by_url.orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumns({"so_far": so_far, "all": F.sum("n").over(by_url)})
    percentiles = [F.min(F.when(100 * F.col("so_far") >= p * F.col("all"), F.col("ms"))).alias(f"p{p}_ms") for p in PERCENTILES]
    return ranked.groupBy("url").agg(F.sum("n").alias("requests"), *percentiles, F.max("ms").alias("max_ms"))


def checkout_funnel(hits: DataFrame) -> DataFrame:
    """``(day, sessions, products, carts, checkouts)``: how far the sessions that began on a day got.

    A step counts if it comes after the one before it, with any hits in between. A cart lies between a
    product page and a checkout exactly if it comes after the session's first product page and before its
    last checkout. So a session is summed up by such first and last hits, and its parts can be summed up
    apart from each other.
    """
    path = F.regexp_extract("url", r"(?i)^(/products/|/cart(?=\?|\z)|/checkout(?=\?|\z))", 1)
    step = F.translate(path, "ACDEHKOPRSTU", "acdehkoprstu")
    rows = hits_in_sessions(hits).select("ip", "session_start", F.struct("ts", "url").alias("at"), step.alias("step"))

    def at(name: str) -> Column:
        return F.when(F.col("step") == name, F.col("at"))

    sessions = rows.groupBy("ip", "session_start").agg(
        F.min(at("/products/")).alias("product"), F.max(at("/cart")).alias("cart"), F.max(at("/checkout")).alias("checkout")
    )
    reached_cart = F.coalesce(F.col("cart") > F.col("product"), F.lit(False))
    paying = sessions.where(reached_cart & F.col("checkout").isNotNull()).drop("cart")
    carts = rows.where("step = '/cart'").select("ip", "session_start", F.col("at").alias("cart"))
    between = (F.col("cart") > F.col("product")) & (F.col("cart") < F.col("checkout"))
    paid = carts.join(paying, ["ip", "session_start"]).where(between).select("ip", "session_start").distinct()
    day = F.to_date("session_start").alias("day")
    reached = sessions.groupBy(day).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("product").alias("products"), F.count_if(reached_cart).alias("carts")
    )
    checkouts = paid.groupBy(day).agg(F.count(F.lit(1)).alias("checkouts"))
    return reached.join(checkouts, "day", "left").withColumn("checkouts", F.coalesce("checkouts", F.lit(0)).cast("long"))


def visitor_retention(hits: DataFrame) -> DataFrame:
    """``(first_day, days_later, visitors, share)``: who of a day's new visitors came on which later day.

    One pass over the hits gives each visitor's set of days. Copies of hits do not change it.
    """
    visitors = hits.groupBy("ip").agg(F.collect_set("day").alias("days"))
    visits = visitors.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    new = F.first("visitors").over(Window.partitionBy("first_day").orderBy("days_later"))
    return counts.withColumn("share", F.col("visitors") / new)


def broken_links(hits: DataFrame) -> DataFrame:
    """``(url, page, hits, last_ts)``: pages with a link to a URL that is missing at its latest time.

    ``hits`` also need their ``line``. A URL that had any other answer than 404 at that time is not
    missing. Hits without a page (``-``) count for the URL's state only.
    """
    line = strip_cr("line")
    status = F.regexp_extract(line, '^[^"]*"[^"]*" *([^ ]*)', 1)
    page = F.regexp_extract(line, '^(?:[^"]*"){3}([^"]*)"', 1)
    seen = hits.select("url", "ts", (status == "404").alias("missing"), page.alias("page"))
    # The later time wins, and at the same time an answer other than 404: the larger number is odd.
    state = 2 * wall_millis("ts") + F.when(F.col("missing"), 0).otherwise(1)
    per_page = seen.groupBy("url", "page").agg(
        F.max(state).alias("state"), F.count_if("missing").alias("hits"), F.max(F.when(F.col("missing"), F.col("ts"))).alias("last_ts")
    )
    missing = per_page.groupBy("url").agg(F.max("state").alias("state")).where("state % 2 = 0").select("url")
    links = per_page.where("hits > 0 AND page NOT IN ('', '-')").join(missing, "url", "left_semi")
    return links.select("url", "page", "hits", "last_ts")


def decoded_parameter(value: Column) -> Column:
    """A URL parameter as text, or NULL if it is no UTF-8: ``+`` is a space, ``%`` and two hex digits a byte.

    Any other ``%`` stays. The bytes are put together in hexadecimal, so that a letter written as
    several ``%`` groups becomes one letter again.
    """
    pieces = F.split(F.translate(value, "+", " "), "%")
    escaped = F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda p: F.when(p.rlike("^[0-9A-Fa-f]{2}"), F.concat(F.substring(p, 1, 2), F.hex(F.substr(p, F.lit(3))))).otherwise(F.concat(F.lit("25"), F.hex(p))),
    )
    text = F.unhex(F.concat(F.hex(F.get(pieces, 0)), F.array_join(escaped, ""))).cast("string")
    return F.try_validate_utf8(text)


def site_search_terms(hits: DataFrame) -> DataFrame:
    """``(term, searches, visitors)``: what visitors look for, from the first ``q=`` parameter of URLs.

    Terms are compared in lower case, without spaces around them; empty ones are left out.
    """
    query = F.regexp_extract("url", r"(?s)^[^?]*\?(.*)", 1)
    first = F.get(F.filter(F.split(query, "&"), lambda p: p.startswith("q=")), 0)
    terms = hits.select("ip", F.trim(F.lower(decoded_parameter(F.substr(first, F.lit(3))))).alias("term")).where("term <> ''")
    per_visitor = terms.groupBy("term", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("term").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("visitors"))


def session_landing_pages(hits: DataFrame) -> DataFrame:
    """``(day, url, sessions, bounces, bounce_rate)``: where sessions begin, and how many end there at once."""
    first = F.min(F.struct("ts", "url")).alias("first")
    sessions = hits_in_sessions(hits).groupBy("ip", "session_start").agg(first, F.count(F.lit(1)).alias("hits"))
    landed = sessions.groupBy(F.to_date("session_start").alias("day"), F.col("first.url").alias("url"))
    counts = landed.agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") == 1).alias("bounces"))
    return counts.withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))


# Product names that nearly every browser sends, whoever made it.
COMMON_PRODUCTS = ["Mozilla", "Gecko", "AppleWebKit", "Version"]
PRODUCT = "([A-Za-z_-]+)/[0-9]"


def client_agent_mix(hits: DataFrame) -> DataFrame:
    """``(day, kind, family, hits)``: hits by what sent them: browsers, crawlers, tools or unknown.

    ``hits`` also need their ``line``. ``family`` is the first product that the user agent names
    besides the common ones, or empty.
    """
    agent = F.regexp_extract("line", '^(?:[^"]*"){5}([^"]*)"', 1)
    kind = (
        F.when(F.col("agent").isin("", "-"), "unknown")
        .when(F.col("agent").rlike("(?i)bot|crawl|spider|probe"), "crawler")
        .when(F.col("agent").startswith("Mozilla/"), "browser")
        .otherwise("tool")
    )
    products = F.filter(F.regexp_extract_all("agent", F.lit(PRODUCT), F.lit(1)), lambda p: ~p.isin(COMMON_PRODUCTS))
    # Few agents send most hits, so they are counted as written before they are taken apart.
    counts = hits.select("day", agent.alias("agent")).groupBy("day", "agent").agg(F.count(F.lit(1)).alias("n"))
    named = counts.groupBy("day", kind.alias("kind"), F.coalesce(F.get(products, 0), F.lit("")).alias("family"))
    return named.agg(F.sum("n").alias("hits"))


def peak_open_requests(hits: DataFrame, times: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(host, day, open_requests, first_at)``: the most requests a server had open at once, and when first.

    A request is open from its time before ``ts`` until ``ts``, both included; negative times are left
    out. It counts on every day it is open, but a day without a timed hit has no row. Starts and ends are
    summed per millisecond, and the running sum cuts a busy server into ranges of time. ``partitions`` is
    how many tasks share the lines and the ranges; without it, Spark chooses.
    """
    timed = timed_hits(hits, times, "ts", partitions).where("ms >= 0")
    end = wall_millis("ts")

    def change(at: Column, step: int, midnight: bool = False) -> Column:
        return F.struct(at.alias("at"), F.lit(step).alias("step"), F.lit(midnight).alias("midnight"))

    # The day begins with what is still open from the day before.
    day_start = change(end - F.pmod(end, F.lit(MILLIS_PER_DAY)), 0, midnight=True)
    changes = F.array(change(end - F.col("ms"), 1), change(end + 1, -1), day_start)
    events = timed.select(F.substring_index("file", "/", 1).alias("host"), F.inline(changes))
    by_time = events.groupBy("host", "at").agg(F.sum("step").alias("step"), F.max("midnight").alias("midnight"))
    counted = KeyedSequence(by_time, "host", ["at"], partitions).with_running_sum("step", "open").result()
    peak = F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak")
    days = counted.groupBy("host", wall_day("at").alias("d")).agg(peak, F.max("midnight").alias("hit")).where("hit")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("d"))
    return days.select("host", day.alias("day"), F.col("peak.open").alias("open_requests"), wall_time(-F.col("peak.before")).alias("first_at"))


def checkout_sources(hits: DataFrame, own_site: str) -> DataFrame:
    """``(site, arrivals, checkouts)``: which outside sites bring visitors, and how many sessions check out.

    ``hits`` also need their ``line``. A session that checks out counts for the site of the client's last
    arrival until then, in whatever session that was, or for ``-`` if there was none.
    """
    site = F.lower(F.regexp_extract("line", r'(?i)^(?:[^"]*"){3}https?://([^/?#:"]*)[^"]*"', 1))
    order = ["ts", "url", "file", "offset"]
    rows = hits.select("ip", *order, F.when(~site.isin("", own_site), site).alias("arrival"))
    seq = with_session_start(KeyedSequence(rows, "ip", order)).with_filled("arrival", "source")
    paying = seq.result().where(F.col("url").rlike(r"(?i)^/checkout(?:\?|\z)"))
    sessions = paying.groupBy("ip", "session_start").agg(F.min_by("source", F.struct(*order)).alias("source"))
    checkouts = sessions.groupBy(F.coalesce("source", F.lit("-")).alias("site")).agg(F.count(F.lit(1)).alias("n"))
    arrivals = rows.where("arrival IS NOT NULL").groupBy(F.col("arrival").alias("site")).agg(F.count(F.lit(1)).alias("n"))
    both = arrivals.select("site", F.col("n").alias("arrivals"), F.lit(0).alias("checkouts")).union(checkouts.select("site", F.lit(0), "n"))
    return both.groupBy("site").agg(F.sum("arrivals").alias("arrivals"), F.sum("checkouts").alias("checkouts"))


def anonymous_lines(hits: DataFrame, secret: bytes) -> DataFrame:
    """``(file, offset, visitor, rest)``: access lines without client addresses and user names.

    ``hits`` also need their ``line``. ``visitor`` is a keyed hash (HMAC-SHA-256) of the address, so equal
    addresses stay equal, and nobody without the secret can test whether an address is in the log. The
    forwarded-for field, which names addresses too, becomes ``-``. The hash is computed in Python because a
    secret within a Spark expression would show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def visitor(ips: pd.Series) -> pd.Series:
        return ips.map(lambda ip: hmac.digest(secret, ip.encode(), "sha256").hex())

    forwarded = F.regexp_replace(strip_cr("line"), '^((?:[^"]*"){7})[^"]*', "$1-")
    rest = F.regexp_replace(forwarded, "^[^ ]* ([^ ]*) [^ ]* ", "$1 - ")
    return hits.select("file", "offset", visitor("ip").alias("visitor"), rest.alias("rest"))
