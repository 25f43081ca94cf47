"""Search for secrets that never scans the same text twice.

Every distinct text is a blob, named by its SHA-256.  A ledger holds, for
each blob and version of a rule, what was found.  A run scans only the
pairs that the ledger lacks, adds them to it, and joins the findings back
to every row that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern`` that do not overlap.

    A match counts if its group ``group`` has ``min_chars`` characters or
    more.  A changed rule needs a new ``version``.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Spans at the same place are listed in the order of these rules.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    # A run that is too short cannot hold a longer match, so the length may stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("host_token", r"(?:gh[opsu]|glpat|xox[abp])[_-][A-Za-z0-9_-]{20,}"),
)
LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start: int, end: int>>"


def blob_id(text: Column) -> Column:
    """The name of a text; null is named as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _spans(text: Column, matches: Column, rule: Rule) -> Column:
    """Places of ``matches`` in ``text`` (characters, end exclusive), from the text between them."""
    found = F.transform(F.split(text, rule.pattern), lambda gap, i: F.struct(
        F.length(gap).alias("gap"), F.get(matches, i).alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done: Column, item: Column) -> Column:
        begin = done["at"] + item["gap"]
        end = begin + F.coalesce(F.length(item["match"]), F.lit(0))
        value = F.regexp_extract(item["match"], rule.pattern, rule.group) if rule.group else item["match"]
        kept = F.when(F.length(value) >= rule.min_chars,
                      F.array_append(done["spans"], F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.coalesce(kept, done["spans"]).alias("spans"))

    return F.aggregate(found, start, add, lambda done: done["spans"])


def scan_new(docs: DataFrame, ledger: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the blobs of ``docs`` and rules that ``ledger`` lacks."""
    blobs = (docs.select(blob_id(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    names = [rule.name for rule in rules]
    done = (ledger.where(F.col("rule").isin(names)).groupBy("blob").agg(F.collect_set("rule").alias("done")))
    open_blobs = (blobs.join(done, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
                  .where(F.size("done") < len(rules)))
    for rule in rules:
        matches = F.when(~F.array_contains("done", rule.name),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        open_blobs = open_blobs.withColumn(rule.name, matches)
    none = F.array().cast("array<struct<start: int, end: int>>")
    results = [F.struct(F.lit(rule.name).alias("rule"),
                        F.when(F.size(rule.name) > 0, _spans(F.col("text"), F.col(rule.name), rule))
                        .when(F.col(rule.name).isNotNull(), none).alias("spans")) for rule in rules]
    return (open_blobs.select("blob", F.explode(F.array(*results)).alias("r"))
            .select("blob", "r.rule", "r.spans").where(F.col("spans").isNotNull()))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def scan(docs: DataFrame, ledger_path: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``docs`` and return every row's findings.

    Adds ``secrets`` to the columns of ``docs``: an array of ``start, rank,
    end, kind``, sorted, empty where nothing was found; ``rank`` is the
    rule's place in ``rules``.  ``ledger_path`` is a folder that the job may
    create and add to.  Null texts have no secrets.  Repeated rows stay.
    """
    spark = docs.sparkSession
    spark.range(0).select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("r")).select("r.*").write.mode("append").parquet(ledger_path)
    scan_new(docs, read_ledger(spark, ledger_path), text, rules).write.mode("append").parquet(ledger_path)
    ranks = F.array_position(F.array(*(F.lit(rule.name) for rule in rules)), F.col("rule")) - 1
    # A job that was stopped while writing may have left a pair twice.
    found = (read_ledger(spark, ledger_path)
             .where(F.col("rule").isin([rule.name for rule in rules]) & (F.size("spans") > 0))
             .select("blob", ranks.cast("int").alias("rank"), F.substring_index("rule", "@", 1).alias("kind"),
                     F.explode("spans").alias("s"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("s.start", "rank", "s.end", "kind")))
                                  .alias("__found")))
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    return (docs.withColumn("__blob", blob_id(F.col(text)))
            .join(found.withColumnRenamed("blob", "__blob"), "__blob", "left")
            .select(*(F.col(c) for c in docs.columns if c != "secrets"), F.coalesce("__found", none).alias("secrets")))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def hide(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, start, hide, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
