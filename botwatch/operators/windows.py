"""Requests per address per event-time window, and rate-limit detection.

Counts are hash aggregations on ``(ip, window start)`` with map-side
partial aggregation, so a hot address is combined inside each task before
the shuffle.  Sliding windows whose length is a multiple of the slide are
counted per slide bucket first and then rolled up into windows, so each
event is shuffled once instead of once per window it falls in.  The number
of tasks that count them grows with the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to, to_ts
from botwatch.session import task_count
from botwatch.settings import DetectionRule

# Windows of one address that are counted in the same task, in window lengths.
BLOCK_WINDOWS = 60

COUNT_COLUMNS = ["ip", "window_start", "window_end", "events_count"]
DETECTION_COLUMNS = COUNT_COLUMNS + ["detection_time"]


def window_starts(events: DataFrame, window_seconds: int, slide_seconds: int,
                  value_cols: list[str]) -> DataFrame:
    """Assign each event to every window holding it: ``ip, start, *value_cols``.

    Windows are ``[start, start + window)`` with ``start`` a multiple of the
    slide.  Only used on pre-aggregated rows, or when the window is not a
    multiple of the slide.
    """
    t = F.col("event_seconds")
    first = t - window_seconds + 1
    first = first + F.pmod(-first, F.lit(slide_seconds))
    last = floor_to(t, slide_seconds)
    # With a slide longer than the window some seconds lie in no window.
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_seconds)))
    return events.select("ip", F.explode(starts).alias("start"), *value_cols)


def request_counts(events: DataFrame, rule: DetectionRule = DetectionRule()) -> DataFrame:
    """Requests per address and window: ``ip, window_start, window_end, events_count``.

    A request is an event with a non-null type; events with a null type
    still create their window.  Repeated events count each time.
    """
    w, s = rule.window_seconds, rule.slide
    if w == s:
        counts = (events.groupBy("ip", floor_to("event_seconds", w).alias("start"))
                  .agg(F.count("event_type").alias("events_count")))
    elif w % s == 0:
        tasks = task_count(events)
        slides = events.select("ip", floor_to("event_seconds", s).alias("event_seconds"), "event_type")
        per_slide = (slides.repartition(tasks, "ip", "event_seconds").groupBy("ip", "event_seconds")
                     .agg(F.count("event_type").alias("n")))
        # A block holds the windows that start in it, so a slide bucket is
        # sent to the one or two blocks of its windows, not once for each.
        block = BLOCK_WINDOWS * w
        t = F.col("event_seconds")
        home = floor_to(t, block)
        blocks = F.sequence(floor_to(t - w + s, block), home, F.lit(block))
        dealt = per_slide.select("ip", "event_seconds", "n", F.explode(blocks).alias("block")).repartition(tasks, "ip", "block")
        counts = (window_starts(dealt, w, s, ["n", "block"])
                  .where(floor_to("start", block) == F.col("block"))
                  .groupBy("ip", "block", "start").agg(F.sum("n").alias("events_count")))
    else:
        counts = (window_starts(events, w, s, ["event_type"])
                  .groupBy("ip", "start").agg(F.count("event_type").alias("events_count")))
    return counts.select("ip", to_ts("start").alias("window_start"),
                         to_ts(F.col("start") + w).alias("window_end"), "events_count")


def detect(counts: DataFrame, limit: int) -> DataFrame:
    """Windows over the limit, stamped on the event clock (at window end).

    The limit is strict: a count equal to it is not a detection.
    """
    return (counts.where(F.col("events_count") > limit)
            .withColumn("detection_time", F.col("window_end")))


def detect_bots(events: DataFrame, rule: DetectionRule = DetectionRule()) -> DataFrame:
    """Rate-limit detections: ``ip, window_start, window_end, events_count, detection_time``."""
    return detect(request_counts(events, rule), rule.limit)


def stamp_processing_time(detections: DataFrame) -> DataFrame:
    """Stamp detections with the wall clock at write time, as a live store would.

    ``current_timestamp()`` is fixed once per query (or micro-batch), so
    every row written together carries the same stamp.
    """
    return detections.withColumn("detection_time", F.current_timestamp())


def rule_sweep(events: DataFrame, window_seconds: list[int], limits: list[int]) -> DataFrame:
    """Compare rate rules: detections, addresses and bot requests per rule.

    Per window length, the per-window counts are computed once; each
    limit is then a conditional aggregate over them.  Distinct addresses
    are counted by first reducing to one row per address, so no distinct
    aggregate has to be expanded per limit.  Output: ``window_seconds,
    limit_requests, detections, ips, bot_requests``.
    """
    finest = min(window_seconds)
    base = (events.groupBy("ip", floor_to("event_seconds", finest).alias("start"))
            .agg(F.count("event_type").alias("n")))
    base = base.where(F.col("n") > 0)
    results = []
    for w in window_seconds:
        if w % finest == 0:
            counts = (base.groupBy("ip", floor_to("start", w).alias("start"))
                      .agg(F.sum("n").alias("n")))
        else:
            counts = (events.groupBy("ip", floor_to("event_seconds", w).alias("start"))
                      .agg(F.count("event_type").alias("n")))
        per_ip = counts.groupBy("ip").agg(
            *[F.count_if(F.col("n") > lim).alias(f"d{i}") for i, lim in enumerate(limits)],
            *[F.sum(F.when(F.col("n") > lim, F.col("n"))).alias(f"r{i}") for i, lim in enumerate(limits)],
            F.max("n").alias("peak"))
        totals = per_ip.agg(
            *[F.sum(f"d{i}").alias(f"d{i}") for i in range(len(limits))],
            *[F.sum(f"r{i}").alias(f"r{i}") for i in range(len(limits))],
            *[F.count_if(F.col("peak") > lim).alias(f"i{i}") for i, lim in enumerate(limits)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(w).alias("window_seconds"), F.lit(lim).alias("limit_requests"),
                     F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("detections"),
                     F.col(f"i{i}").cast("bigint").alias("ips"),
                     F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("bot_requests"))
            for i, lim in enumerate(limits)]))
        results.append(totals.select(rows.alias("r")).select("r.*"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def describe_bursts(events: DataFrame, window_seconds: int, limit: int) -> DataFrame:
    """Detections with their request mix, for tumbling windows.

    One aggregation over all requests gives each window's counts and its
    sets of categories and seconds; a window's second set holds at most
    ``window_seconds`` values, so the sets stay small even for the busiest
    address.  Windows over the limit are kept.  Output: ``ip,
    window_start, requests, clicks, views, click_share, categories,
    seconds_active``.
    """
    requests = events.where(F.col("event_type").isNotNull())
    per_window = requests.groupBy("ip", floor_to("event_seconds", window_seconds).alias("start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.size(F.collect_set("category_id")).cast("bigint").alias("categories"),
        F.size(F.collect_set("event_seconds")).cast("bigint").alias("seconds_active"))
    return per_window.where(F.col("requests") > limit).select(
        "ip", to_ts("start").alias("window_start"), "requests", "clicks", "views",
        (F.col("clicks") / F.col("requests")).alias("click_share"), "categories",
        "seconds_active")


def request_rate_quantiles(events: DataFrame, window_seconds: int = 10,
                           bucket_seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-address window counts per hour.

    Groups are address-windows with at least one request; a group belongs
    to the hour holding its window start.  ``percentile_approx`` keeps a
    bounded sketch per hour, so no hour's counts are ever collected.
    """
    counts = (events.groupBy("ip", floor_to("event_seconds", window_seconds).alias("start"))
              .agg(F.count("event_type").alias("n")).where(F.col("n") > 0))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy(floor_to("start", bucket_seconds).alias("hour"))
            .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
            .select(to_ts("hour").alias("hour_start"), "windows",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def distinct_ips_hourly(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, requests and approximate distinct addresses per UTC hour.

    The distinct count is a HyperLogLog++ sketch merged across tasks; with
    ``rsd=0.01`` its error is far inside 5%.
    """
    return (events.groupBy(floor_to("event_seconds", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count("event_type").alias("requests"),
                 F.approx_count_distinct("ip", rsd).alias("distinct_ips"))
            .select(to_ts("hour").alias("hour_start"), "rows", "requests", "distinct_ips"))


def compare_detections(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """Per UTC hour, how many detections two sources share and which only one has.

    Detections match when address and window are equal.  Output:
    ``hour_start, <first>_detections, <second>_detections, found_in_both,
    <first>_only, <second>_only``.
    """
    key = ["ip", "window_start", "window_end"]
    sides = [side.select(*key, F.lit(1).alias(mark)) for side, mark in ((first, "_a"), (second, "_b"))]
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 3600) * 3600)
    a, b, both = F.count("_a"), F.count("_b"), F.count(F.col("_a") + F.col("_b"))
    return (sides[0].join(sides[1], key, "full").groupBy(hour.alias("hour_start"))
            .agg(a.alias(f"{first_name}_detections"), b.alias(f"{second_name}_detections"),
                 both.alias("found_in_both"), (a - both).alias(f"{first_name}_only"),
                 (b - both).alias(f"{second_name}_only")))
