"""What addresses do: click rates and category transitions.

A *request* is an event with a non-null type.  ``clicks`` and ``views``
count the exact spellings ``click`` and ``view``; other spellings count
only as requests.  A *transition* is a pair of neighbouring events of one
address, ordered by ``(event time, category)``, from the earlier category
to the later one; same-category pairs count.

Events are first totalled per address, second and category, which a
map-side combine does before the shuffle; neighbours are then found among
those cells with ``lag`` inside ``(ip, time bucket)`` partitions, and the
one pair that crosses into each bucket is recovered from the first and
last cell of every bucket.  A busy address is thereby reduced to a bounded
number of cells per bucket and spread over many window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to, to_ts
from botwatch.settings import CLICK, LOOKBACK_SECONDS, VIEW

PAIR_BUCKET_SECONDS = 3600


def in_lookback(events: DataFrame, as_of_seconds: int, lookback_seconds: int) -> DataFrame:
    """Events in ``[as_of - lookback, as_of)``; the filter reaches the scan."""
    t = F.col("event_seconds")
    return events.where((t >= as_of_seconds - lookback_seconds) & (t < as_of_seconds))


def _rate_aggs():
    return [F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("event_type") == CLICK).alias("clicks"),
            F.count_if(F.col("event_type") == VIEW).alias("views")]


def _rates(df: DataFrame, minutes: float) -> DataFrame:
    return (df.withColumn("clicks_per_minute", F.col("clicks") / F.lit(float(minutes)))
            .withColumn("click_share", F.col("clicks") / F.col("requests")))


def click_rates(events: DataFrame, as_of_seconds: int,
                lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Per address over the look-back: ``ip, requests, clicks, views,
    clicks_per_minute, click_share``."""
    recent = in_lookback(events, as_of_seconds, lookback_seconds).where(
        F.col("event_type").isNotNull())
    return _rates(recent.groupBy("ip").agg(*_rate_aggs()),
                  lookback_seconds / 60)


def rolling_click_rates(events: DataFrame, window_seconds: int = 600,
                        slide_seconds: int = 60) -> DataFrame:
    """Click rates in every sliding window, per address.

    Requests are first totalled per address and slide bucket; each bucket
    total is then added to the ``window / slide`` windows holding it.
    Output: ``ip, window_start, window_end, requests, clicks, views,
    clicks_per_minute, click_share``.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window must be a multiple of the slide")
    k = window_seconds // slide_seconds
    requests = events.where(F.col("event_type").isNotNull())
    per_slide = (requests.groupBy("ip", floor_to("event_seconds", slide_seconds).alias("b"))
                 .agg(*_rate_aggs()))
    starts = F.sequence(F.col("b") - (k - 1) * slide_seconds, F.col("b"), F.lit(slide_seconds))
    rolled = (per_slide.select("ip", F.explode(starts).alias("start"), "requests", "clicks", "views")
              .groupBy("ip", "start")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("requests", "clicks", "views")]))
    out = rolled.select("ip", to_ts("start").alias("window_start"),
                        to_ts(F.col("start") + window_seconds).alias("window_end"),
                        "requests", "clicks", "views")
    return _rates(out, window_seconds / 60)


def category_cells(events: DataFrame, key: str = "ip") -> DataFrame:
    """Events totalled per ``key``, second and category: ``key, event_seconds,
    category_id, n``.

    Events of one key in one second are ordered by category, so a cell's
    events sit next to each other in the key's sequence.  The totals are
    hash-aggregated with a map-side combine, so a busy address is reduced
    to at most one row per second and category before any shuffle.
    """
    return (events.where(F.col("category_id").isNotNull())
            .groupBy(key, "event_seconds", "category_id").agg(F.count(F.lit(1)).alias("n")))


def timed_pairs_from_cells(cells: DataFrame, key: str = "ip",
                           bucket_seconds: int = PAIR_BUCKET_SECONDS) -> DataFrame:
    """Weighted neighbouring category pairs from category cells, with their times.

    A cell of ``n`` events gives ``n - 1`` same-category pairs; each cell
    and the next cell of its key in ``(second, category)`` order give one
    pair.  Neighbouring cells are found with ``lag`` inside ``(key, time
    bucket)`` partitions, which also emit the same-category pairs; the pair
    that crosses into each bucket comes from the last cell of the bucket
    before.  Both branches read the cells through the same plan, so the
    cells' shuffle is computed once and reused.  Output: ``key,
    from_category, to_category, from_seconds, to_seconds, transitions``
    (not yet totalled).
    """
    cells = cells.withColumn("_b", F.floor(F.col("event_seconds") / bucket_seconds))
    cell = F.struct(F.col("event_seconds").alias("t"), F.col("category_id").alias("c"),
                    F.col("n").alias("n"))

    def pair(frm, to, weight):
        return F.struct(frm["c"].alias("from_category"), to["c"].alias("to_category"),
                        frm["t"].alias("from_seconds"), to["t"].alias("to_seconds"),
                        weight.cast("bigint").alias("transitions"))

    w = Window.partitionBy(key, "_b").orderBy("event_seconds", "category_id")
    here, prev = F.col("_cell"), F.col("_prev")
    within = (cells.withColumn("_cell", cell).withColumn("_prev", F.lag(cell).over(w))
              .select(key, F.explode(F.filter(F.array(
                  F.when(here["n"] > 1, pair(here, here, here["n"] - 1)),
                  F.when(prev.isNotNull(), pair(prev, here, F.lit(1)))),
                  lambda x: x.isNotNull())).alias("p"))
              .select(key, "p.*"))
    ends = cells.groupBy(key, "_b").agg(F.min(cell).alias("first"), F.max(cell).alias("last"))
    w2 = Window.partitionBy(key).orderBy("_b")
    edges = (ends.withColumn("_prev", F.lag("last").over(w2))
             .where(F.col("_prev").isNotNull())
             .select(key, pair(F.col("_prev"), F.col("first"), F.lit(1)).alias("p"))
             .select(key, "p.*"))
    return within.unionByName(edges)


def pairs_from_cells(cells: DataFrame, key: str = "ip",
                     bucket_seconds: int = PAIR_BUCKET_SECONDS) -> DataFrame:
    """Weighted neighbouring category pairs: ``key, from_category, to_category,
    transitions`` (not yet totalled); see :func:`timed_pairs_from_cells`."""
    return timed_pairs_from_cells(cells, key, bucket_seconds).drop("from_seconds", "to_seconds")


def windowed_transitions(cells: DataFrame, window_seconds: int = 600,
                         slide_seconds: int = 60) -> DataFrame:
    """Transitions per address in every sliding window, from category cells.

    Windows are contiguous time ranges, so two events are neighbours inside
    a window exactly when they are neighbours overall and both lie in it.
    Each pair is therefore added to the windows ``[s, s + window)`` (``s`` a
    multiple of the slide) holding both of its ends, at most ``window /
    slide`` of them.  Output: ``ip, window_start, window_end,
    from_category, to_category, transitions``.
    """
    pairs = timed_pairs_from_cells(cells)
    lo = F.col("to_seconds") - window_seconds + 1
    first = lo + F.pmod(-lo, F.lit(slide_seconds))
    last = floor_to("from_seconds", slide_seconds)
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_seconds)))
    per_window = pairs.select("ip", F.explode(starts).alias("s"), "from_category", "to_category",
                              "transitions")
    totals = (per_window.groupBy("ip", "s", "from_category", "to_category")
              .agg(F.sum("transitions").cast("bigint").alias("transitions")))
    return totals.select("ip", to_ts("s").alias("window_start"),
                         to_ts(F.col("s") + window_seconds).alias("window_end"),
                         "from_category", "to_category", "transitions")


def consecutive_pairs(events: DataFrame, key: str = "ip",
                      bucket_seconds: int = PAIR_BUCKET_SECONDS) -> DataFrame:
    """Neighbouring category pairs per ``key``, weighted.

    ``events`` needs ``event_seconds`` and ``category_id``; events without
    a category are left out.  Order is ``(event_seconds, category_id)``;
    ties are identical in both, so the sequence of categories is fully
    determined.  Output: ``key, from_category, to_category, transitions``,
    with a pair possibly spread over several rows.
    """
    return pairs_from_cells(category_cells(events, key), key, bucket_seconds)


def transitions(events: DataFrame, as_of_seconds: int,
                lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Category transitions per address over the look-back.

    Any event with a category counts, whatever its type.  Output: ``ip,
    from_category, to_category, transitions``.
    """
    recent = in_lookback(events, as_of_seconds, lookback_seconds)
    return (consecutive_pairs(recent).groupBy("ip", "from_category", "to_category")
            .agg(F.sum("transitions").cast("bigint").alias("transitions")))


def transition_matrix(events: DataFrame) -> DataFrame:
    """Site-wide transitions: ``from_category, to_category, transitions, ips``.

    Pairs are totalled per address first, so the distinct-address count is
    a plain count over that much smaller table.
    """
    pairs = consecutive_pairs(events)
    per_ip = (pairs.groupBy("from_category", "to_category", "ip")
              .agg(F.sum("transitions").alias("n")))
    return per_ip.groupBy("from_category", "to_category").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("ips"))


def user_activity(events: DataFrame, banned: DataFrame, as_of_seconds: int,
                  lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Browsing summary of addresses not banned at ``as_of``.

    ``transitions`` is the number of look-back events with a category
    minus one (never below zero).  Output: ``ip, requests, clicks,
    click_share, categories, transitions``.
    """
    recent = in_lookback(events, as_of_seconds, lookback_seconds)
    per_ip = recent.groupBy("ip").agg(
        F.count("event_type").alias("requests"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"),
        F.count_distinct("category_id").alias("categories"),
        F.count("category_id").alias("with_category"))
    kept = per_ip.where(F.col("requests") > 0).join(banned.select("ip"), "ip", "left_anti")
    return kept.select("ip", "requests", "clicks",
                       (F.col("clicks") / F.col("requests")).alias("click_share"),
                       "categories",
                       F.greatest(F.col("with_category") - 1, F.lit(0)).cast("bigint")
                       .alias("transitions"))


def category_outliers(events: DataFrame, min_requests: int = 20, min_share: float = 0.5,
                      min_lift: float = 3.0, bucket_seconds: int = 3600) -> DataFrame:
    """Addresses that concentrate on one category far above the site-wide mix.

    Per time bucket (an hour by default), an address with at least
    ``min_requests`` requests is reported for a category when that category
    holds at least ``min_share`` of its requests and at least ``min_lift``
    times the category's share of all requests in the bucket.  Requests
    without a category count in both totals but are never reported.  They
    are totalled per bucket, address and category first (a map-side
    combine); the address totals come from a window over those few rows per
    address, and the site-wide shares from a table of buckets by
    categories.  Output: ``hour_start, category_id, ip, requests,
    ip_requests, ip_share, site_share``.
    """
    requests = events.where(F.col("event_type").isNotNull())
    cells = (requests.groupBy(floor_to("event_seconds", bucket_seconds).alias("_h"), "ip",
                              "category_id")
             .agg(F.count(F.lit(1)).alias("requests")))
    per_ip = cells.withColumn("ip_requests",
                              F.sum("requests").over(Window.partitionBy("_h", "ip")))
    site = cells.groupBy("_h", "category_id").agg(F.sum("requests").alias("_cat"))
    site = site.withColumn("site_share",
                           F.col("_cat") / F.sum("_cat").over(Window.partitionBy("_h")))
    ip_share = F.col("requests") / F.col("ip_requests")
    out = (per_ip.where(F.col("ip_requests") >= min_requests)
           .join(site.select("_h", "category_id", "site_share"), ["_h", "category_id"])
           .withColumn("ip_share", ip_share)
           .where((F.col("ip_share") >= min_share)
                  & (F.col("ip_share") >= F.col("site_share") * min_lift)))
    return out.select(to_ts("_h").alias("hour_start"), "category_id", "ip",
                      "requests", F.col("ip_requests").cast("bigint").alias("ip_requests"),
                      "ip_share", "site_share")
