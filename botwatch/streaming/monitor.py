"""The live monitor: who is banned now, and what each address did lately.

Every micro-batch adds its counts per address, second and category to a
table partitioned by hour, then writes three snapshots from the hours that
still matter: the ban list, click rates and category transitions.  Late
records count for as long as they can change a snapshot.  A retried
micro-batch rewrites its own counts and snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_to, to_ts
from botwatch.operators import activity
from botwatch.settings import CLICK, DetectionRule
from botwatch.streaming import sinks

CELLS = "ip string, event_seconds bigint, category_id int, n bigint, requests bigint, clicks bigint"
BANS = "ip string, detection_time timestamp, banned_until timestamp"
RATES = "ip string, requests bigint, clicks bigint, clicks_per_minute double"
TRANSITIONS = "ip string, from_category int, to_category int, transitions bigint"
# Written in this order; a snapshot is complete once its last table is.
SNAPSHOTS = {"bans": BANS, "rates": RATES, "transitions": TRANSITIONS}

# Events dated too far ahead, as kept aside.
AHEAD = "partition int, offset bigint, event_time timestamp, ip string, event_type string, category_id int, batch_id bigint"
AHEAD_COLUMNS = [column.split()[0] for column in AHEAD.split(", ")][:-1]


def _cells(clicks: DataFrame) -> DataFrame:
    return (clicks.groupBy("ip", F.unix_seconds("event_time").alias("event_seconds"), "category_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count("event_type").alias("requests"),
                 F.count_if(F.col("event_type") == CLICK).alias("clicks"))
            .withColumn("hour", F.floor(F.col("event_seconds") / 3600)))


def _read_cells(spark: SparkSession, path: str, since: int, until: int) -> DataFrame:
    """Counts of events in ``[since, until)``, from the folders of those hours alone."""
    parts = [sinks.read_sink(spark, f"{path}/hour={hour}", CELLS + ", batch_id bigint")
             for hour in range(since // 3600, (until - 1) // 3600 + 1)]
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    return cells.where((F.col("event_seconds") >= since) & (F.col("event_seconds") < until))


def ban_list(cells: DataFrame, as_of: int, rule: DetectionRule, ban_seconds: int) -> DataFrame:
    """Addresses banned at ``as_of``, each with its latest detection and the end of its ban."""
    first = floor_to("event_seconds", rule.slide) + rule.window_seconds
    ends = F.array(*(first - rule.slide * i for i in range(-(-rule.window_seconds // rule.slide))))
    return (cells.select("ip", "event_seconds", "requests", F.explode(ends).alias("end"))
            .where(F.col("end") > F.col("event_seconds"))
            .groupBy("ip", "end").agg(F.sum("requests").alias("requests"))
            .where((F.col("requests") > rule.limit) & (F.col("end") > as_of - ban_seconds) & (F.col("end") <= as_of))
            .groupBy("ip").agg(F.max("end").alias("end"))
            .select("ip", to_ts("end").alias("detection_time"), to_ts(F.col("end") + ban_seconds).alias("banned_until")))


def click_rates(cells: DataFrame, lookback_seconds: int) -> DataFrame:
    """Requests, clicks and clicks a minute per address."""
    return (cells.groupBy("ip").agg(F.sum("requests").alias("requests"), F.sum("clicks").alias("clicks"))
            .withColumn("clicks_per_minute", F.col("clicks") / (lookback_seconds / 60)))


def transitions(cells: DataFrame) -> DataFrame:
    """Category transitions per address."""
    merged = (cells.where(F.col("category_id").isNotNull())
              .groupBy("ip", "event_seconds", "category_id").agg(F.sum("n").alias("n")))
    return (activity.pairs_from_cells(merged).groupBy("ip", "from_category", "to_category")
            .agg(F.sum("transitions").alias("transitions")))


def start_monitor(decoded: DataFrame, root: str, checkpoint: str, rule: DetectionRule = DetectionRule(),
                  ban_seconds: int = 600, lookback_seconds: int = 600, as_of: int | None = None,
                  ahead_seconds: int = 3600, trigger: dict | None = None):
    """Keep the monitor's tables under ``root`` from a decoded topic stream with its send ``timestamp``.

    Snapshots are taken at the latest send time of the micro-batch, which
    no wrong event time can move, or at ``as_of`` (epoch seconds).  Clocks
    may differ, so events dated up to ``ahead_seconds`` after it are counted
    for later snapshots.  Those dated further ahead go to a quarantine,
    which :func:`read_ahead` reads.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = as_of if as_of is not None else batch.agg(F.max(F.unix_seconds("timestamp")) + 1).first()[0]
        if now is None:
            return
        banned_since, seen_since = now - ban_seconds - rule.window_seconds, now - lookback_seconds
        since = min(banned_since, seen_since)
        ahead = F.col("event_time") >= to_ts(F.lit(now + ahead_seconds))
        sinks.write_batch(batch.where(F.col("accepted") & ahead).select(*AHEAD_COLUMNS), f"{root}/ahead", batch_id)
        recent = (F.col("event_time") >= to_ts(F.lit(since))) & ~ahead
        sinks.write_batch(_cells(batch.where(F.col("accepted") & recent)), f"{root}/cells", batch_id, ("hour",))
        cells = _read_cells(spark, f"{root}/cells", since, now)
        lately = cells.where(F.col("event_seconds") >= seen_since)
        found = {"bans": ban_list(cells, now, rule, ban_seconds), "rates": click_rates(lately, lookback_seconds),
                 "transitions": transitions(lately)}
        for name in SNAPSHOTS:
            found[name].write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
    return sinks.start(decoded, sink, checkpoint, "append", trigger)


def read_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The latest complete ``bans``, ``rates`` and ``transitions`` (empty before the first)."""
    last = list(SNAPSHOTS)[-1]
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{last}/batch_id=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [int(s.getPath().getParent().getName().partition("=")[2]) for s in files.globStatus(pattern) or ()]
    if not batches:
        return {name: spark.createDataFrame([], schema) for name, schema in SNAPSHOTS.items()}
    return {name: spark.read.schema(schema).parquet(f"{root}/{name}/batch_id={max(batches)}")
            for name, schema in SNAPSHOTS.items()}


def read_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Events that the monitor left out because their time was too far ahead."""
    return sinks.read_sink(spark, f"{root}/ahead", AHEAD).select(*AHEAD_COLUMNS)


def report(tables: dict[str, DataFrame], as_of=None) -> DataFrame:
    """One row per address that is banned or was seen lately, from a snapshot's tables.

    A ban counts until its end by the reader's clock, or by ``as_of`` (a
    timestamp column), though no later snapshot has been written.
    """
    now = F.current_timestamp() if as_of is None else as_of
    tables = {**tables, "bans": tables["bans"].where(F.col("banned_until") > now)}
    moves = tables["transitions"].groupBy("ip").agg(F.sum("transitions").alias("transitions"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (tables["rates"].join(tables["bans"], "ip", "full").join(moves, "ip", "left")
            .select("ip", F.col("banned_until").isNotNull().alias("is_banned"), "banned_until", zero("requests"),
                    zero("clicks"), zero("clicks_per_minute"), zero("transitions")))
