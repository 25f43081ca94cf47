"""Removal of lines that are the same as, or nearly the same as, an earlier line.

A line is the set of its five-word runs; fewer words are one run.  Lines
match if their sets have a Jaccard similarity of 3/4 or more, and all
matching pairs are found:

* With the runs of every line in one common order, two matching lines share
  a run among the first quarter (plus one) of each.  A first pass uses the
  order of the hashes and drops all lines that share no such run.
* The lines left are ordered again, rarest run first, so that passages
  common to many lines come last.  Lines that share a run in the first
  quarter are candidates if their lengths and the places of the run allow
  enough other runs in common.
* Lines that differ only in runs of no other line match the same lines.  They
  are compared as one, so that many copies of a line, each with a change of
  its own in the same place, make no pairs with each other.
* Candidates are verified on their full sets.

Each step is written before the next begins, and what was shuffled for it is
freed, so that the disk never holds the shuffled rows of all steps at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.session import run_dir, stored, work_dir

RUN_WORDS = 5


def _enough(shared: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets of ``n_a`` and ``n_b`` with ``shared`` in common reach 3/4."""
    return 7 * shared >= 3 * (n_a + n_b)


def _runs(line: Column) -> Column:
    """Sorted hashes of the distinct five-word runs of a line; none without words."""
    words = F.filter(F.split(F.lower(line), r"[ \t\x0B\f\r]+"), lambda w: w != "")

    def runs(words: Column) -> Column:
        run = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, RUN_WORDS))))
        return F.slice(run, 1, F.greatest(F.size(words) - (RUN_WORDS - 1), F.lit(1)))

    # The one-element array gives the words a name, so that they are split once.
    return F.sort_array(F.array_distinct(F.flatten(F.transform(F.array(words), runs))))


def _lines(docs: DataFrame) -> DataFrame:
    """``at`` (document and line number, from 0), two hashes ``h, g`` and ``line`` of all lines with words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (lines.where(F.col("line").rlike(r"[^ \t\x0B\f\r]"))
            .select(F.struct("doc_id", "line_no").alias("at"), F.xxhash64("line").alias("h"),
                    F.xxhash64(F.lit(1), "line").alias("g"), "line"))


def _candidates(runs: DataFrame) -> DataFrame:
    """Places of lines that share one of their first runs, by hash, with a line of similar length."""
    n = F.size("runs")
    first = runs.select("at", n.alias("n"), F.explode(F.slice("runs", 1, F.floor(n / 4).cast("int") + 1)).alias("run"))
    # Part of the hash will do: a chance match only adds a candidate.
    first = first.withColumn("run", F.shiftright("run", 24))
    order = Window.partitionBy("run").orderBy("n")
    # The nearest lengths are the lines before and after.
    near = (4 * F.lag("n").over(order) >= 3 * F.col("n")) | (4 * F.col("n") >= 3 * F.lead("n").over(order))
    return first.withColumn("near", near).where("near").select("at").distinct()


def _by_rarity(runs: DataFrame) -> DataFrame:
    """``id, n, shared``: each line's runs that occur in other lines, rarest first.

    A line of which less than 3/4 occurs in other lines matches none of them and is left out.
    """
    each = runs.select("id", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    return (each.withColumn("lines", F.count("*").over(Window.partitionBy("run"))).where("lines > 1")
            .groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("lines", "run"))).alias("shared"))
            .where(4 * F.size("shared") >= 3 * F.col("n"))
            .select("id", "n", F.col("shared.run").alias("shared")))


def _kinds(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The different lines that may match others, and the kinds they fall into.

    Lines of the same number of runs, of which the same ones occur in other
    lines, match the same lines, so they are compared as one kind.  Gives
    ``h, g, at, kind`` of each line, at its first place, and ``kind, n,
    shared`` of each kind.
    """
    runs = _runs(F.col("line")).alias("runs")
    # One aggregate over one struct: every use below reads the same shuffle.
    distinct = (lines.groupBy("h", "g").agg(F.min(F.struct("at", "line")).alias("first"))
                .select("h", "g", F.col("first.at").alias("at"), F.col("first.line").alias("line")))
    # Found by hash, the texts of the lines stay where they are.
    found = distinct.select("h", "g", "at").join(_candidates(distinct.select("at", runs)), "at").select("h", "g")
    # Short numbers stand for the lines in all rows about their runs.
    left = stored(distinct.join(found, ["h", "g"], "left_semi")
                  .select(F.monotonically_increasing_id().alias("id"), "h", "g", "at", "line"), f"{folder}/left")
    shared = stored(_by_rarity(left.select("id", runs)).withColumn("kind", F.xxhash64("n", "shared")), f"{folder}/shared")
    members = stored(shared.select("id", "kind").join(left.select("id", "h", "g", "at"), "id").drop("id"), f"{folder}/members")
    return members, stored(shared.select("kind", "n", "shared").distinct(), f"{folder}/kinds")


def _parities(runs: str) -> list[Column]:
    """Four numbers whose 256 bits tell if an odd count of ``runs`` fell on each.

    A run that only one of two sets has changes one bit, so the sets differ
    in at least as many runs as these numbers do in bits.
    """
    bit = lambda run: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(run, 2).bitwiseAND(63).cast("int"))
    return [F.aggregate(F.filter(runs, lambda run: run.bitwiseAND(3) == part), F.lit(0).cast("long"),
                        lambda bits, run: bits.bitwiseXOR(bit(run))).alias(f"bits{part}") for part in range(4)]


def _pairs(kinds: DataFrame) -> DataFrame:
    """``a, b``: all pairs of different kinds whose lines match, each once."""
    # Runs of no other line come before all shared ones.
    alone = (F.col("n") - F.size("shared")).alias("alone")
    first = (kinds.select("kind", "n", alone, F.slice("shared", 1, F.floor(F.col("n") / 4).cast("int") + 1 - alone).alias("runs"),
                          *_parities("shared"))
             .select("*", F.posexplode("runs").alias("i", "run"))
             .withColumn("place", F.col("alone") + F.col("i")).withColumn("before", F.slice("runs", 1, F.col("i"))).drop("runs", "i"))
    a, b = first.alias("a"), first.alias("b")
    n_a, n_b = F.col("a.n"), F.col("b.n")
    apart = F.col("a.alone") + F.col("b.alone")
    for part in range(4):
        apart += F.bit_count(F.col(f"a.bits{part}").bitwiseXOR(F.col(f"b.bits{part}")))
    pairs = (a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.kind") < F.col("b.kind"))
                    & _enough(F.least(n_a - F.col("a.place"), n_b - F.col("b.place")), n_a, n_b)
                    # With 3/7 of both sizes in common, at most 1/7 is not.
                    & (7 * apart <= n_a + n_b)
                    # Only the first run in common makes a pair.
                    & ~F.arrays_overlap("a.before", "b.before"))
             .select(F.col("a.kind").alias("a"), F.col("b.kind").alias("b")))
    side = lambda x: kinds.select(F.col("kind").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"runs_{x}"))
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_enough(shared, F.col("n_a"), F.col("n_b"))).select("a", "b"))


def _links(members: DataFrame, kinds: DataFrame, folder: str) -> DataFrame:
    """``h, g, n_links, later`` of the lines that match others; ``later`` if one of those comes first."""
    sizes = members.groupBy("kind").agg(F.count("*").alias("lines"), F.min("at").alias("first"))
    pairs = stored(_pairs(kinds), f"{folder}/pairs")
    both = pairs.select(F.col("a").alias("to"), F.col("b").alias("kind")).unionByName(
        pairs.select(F.col("b").alias("to"), F.col("a").alias("kind")))
    # Lines of one kind match each other if enough of their runs are shared ones.
    within = kinds.where(_enough(F.size("shared"), F.col("n"), F.col("n"))).select(F.col("kind").alias("to"), "kind")
    near = (both.unionByName(within).join(sizes, "kind").groupBy("to")
            .agg((F.sum("lines") - F.max((F.col("kind") == F.col("to")).cast("int"))).alias("n_links"), F.min("first").alias("first")))
    return (members.join(near.withColumnRenamed("to", "kind"), "kind").where("n_links > 0")
            .select("h", "g", "n_links", (F.col("first") < F.col("at")).alias("later")))


def match_lines(docs: DataFrame) -> DataFrame:
    """One row for each line with words, in ``docs`` with ``doc_id`` and ``text``.

    Columns: ``doc_id, line_no``; ``class_doc_id, class_line_no``, the first
    place of the same text; ``n_links``, how many other texts match it; and
    ``kept``, false if an earlier line is the same or matches.  Lines are
    ordered by document and number, a null doc_id first.  Rows that share a
    doc_id share their places.  Null texts have no lines.
    """
    spark, lines = docs.sparkSession, _lines(docs)
    with work_dir(spark, "line_sets") as work:
        links = stored(_links(*_kinds(lines, work), work), f"{run_dir(spark, 'line_dedup')}/links")
    classes = lines.groupBy("h", "g").agg(F.min("at").alias("class")).join(links, ["h", "g"], "left")
    return (lines.select("h", "g", "at").join(classes, ["h", "g"])
            .select("at.doc_id", "at.line_no", F.col("class.doc_id").alias("class_doc_id"),
                    F.col("class.line_no").alias("class_line_no"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    ((F.col("at") == F.col("class")) & ~F.coalesce("later", F.lit(False))).alias("kept")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat or match an earlier one.

    Documents of which nothing but blank lines would be left are dropped;
    those that had no words to begin with stay as they are.
    """
    gone = (match_lines(docs).groupBy(F.col("doc_id").alias("__id"))
            .agg(F.collect_set(F.when(~F.col("kept"), F.col("line_no"))).alias("__gone"), F.bool_or("kept").alias("__any"))
            .where(F.size("__gone") > 0))
    # Written first, the list has a known size; if it is small, Spark leaves the texts where they are.
    found = stored(gone, f"{run_dir(docs.sparkSession, 'line_dedup')}/dropped")
    text = F.when(F.size("__gone") > 0, F.array_join(F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains("__gone", i)), "\n")).otherwise(F.col("text"))
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
            .where(F.coalesce("__any", F.lit(True)))
            .select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns)))
