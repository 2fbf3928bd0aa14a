"""Removal of passages that repeat over several lines, by winnowing line hashes.

A passage is a run of whole lines with at least ``min_words`` words. Over each
document's line hashes slides a window that holds just such a run; the smallest
hash in the window is its fingerprint, so two documents that share a passage are
certain to share a fingerprint. Fingerprints are joined over all documents, and only where
one occurs at several positions are the lines around it looked up and compared.
Windows with equal lines are then joined to the first of them in the order of (doc_id, line). Windows are laid from each line forwards and from each
line backwards, so overlapping matches extend a repeated run both ways as far as
it goes. Every run but the first is deleted.

A run that overlaps its own first occurrence is no repetition. Lines without words
are skipped when runs are compared and go with the run around them. NULL and empty
texts have no lines and are returned as they are; rows without a doc_id cannot be
placed in order and pass unchanged. Rows with equal doc_id and text count as one
document, and all of them lose the same lines. Different texts that share a doc_id are
documents of their own, told apart by ``version``, a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.work import SPACE, discard, read_table, stored, words_of

#: Up to so many documents with runs, 8 bytes each, are told apart by a broadcast.
BROADCAST_RUNS = 4_000_000


def line_hashes(docs: DataFrame) -> DataFrame:
    """One row per line with words: doc_id, version, at (line number), hash, words, before, upto.

    ``before`` and ``upto`` count the document's words ahead of the line and up to its end.
    """
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("doc_id", "version", "at", F.xxhash64(F.regexp_replace("line", f"^{SPACE}+|{SPACE}+$", "")).alias("hash"),
                     F.size(words_of(F.col("line"))).cast("long").alias("words"))
             .where("words > 0"))
    in_order = Window.partitionBy("doc_id", "version").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A repeated row has each line number again, next to the first one.
    return (lines.withColumn("previous", F.lag("at", 1, -1).over(in_order)).where("previous != at").drop("previous")
            .withColumn("upto", F.sum("words").over(so_far))
            .withColumn("before", F.col("upto") - F.col("words")))


def windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` words from and up to each line."""
    of_doc = Window.partitionBy("doc_id", "version")
    ahead = of_doc.orderBy("before").rangeBetween(0, min_words - 1)
    back = of_doc.orderBy("upto").rangeBetween(1 - min_words, 0)

    def run(frame):
        return F.struct(F.min("at").over(frame).alias("first"), F.max("at").over(frame).alias("last"),
                        F.min("hash").over(frame).alias("fingerprint"), F.sum("words").over(frame).alias("words"))

    return (lines.select("doc_id", "version", run(ahead).alias("ahead"), run(back).alias("back"))
            .select("doc_id", "version", F.explode(F.array("ahead", "back")).alias("run"))
            .select("doc_id", "version", "run.*").where(F.col("words") >= min_words).drop("words").distinct())


def passages(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """``matches`` with ``passage``, a hash of all lines from their first to their last."""
    run = ["doc_id", "version", "first", "last"]
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda line: line["hash"])
    return (matches.select(*run, F.explode(F.sequence("first", "last")).alias("at")).join(lines, ["doc_id", "version", "at"])
            .groupBy(*run).agg(F.xxhash64(in_order).alias("passage")))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, version and ``lines``, the array of line numbers that lie in later repeated runs."""
    lines = stored(line_hashes(docs), "line-hashes")
    found = stored(windows(lines, min_words), "line-windows")
    shared = (found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint"))
    matches = stored(passages(found.join(shared, "fingerprint", "left_semi"), lines), "line-matches")
    first = (matches.groupBy("passage")
             .agg(F.min(F.struct("doc_id", "version", "first", "last")).alias("origin"), F.count("*").alias("n")).where("n > 1"))
    later = ((F.col("doc_id") != F.col("origin.doc_id")) | (F.col("version") != F.col("origin.version"))
             | (F.col("first") > F.col("origin.last")))
    runs = stored(matches.join(first, "passage").where(later)
                  .select("doc_id", "version", F.explode(F.sequence("first", "last")).alias("at"))
                  .groupBy("doc_id", "version").agg(F.collect_set("at").alias("lines")), "line-runs")
    discard(lines, found, matches)
    return runs


def without_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs deleted from ``text``, and ``n_lines_removed``."""
    runs = repeated_runs(docs.select("doc_id", "text"), min_words).select(
        F.col("doc_id").alias("_run_doc"), F.col("version").alias("_run_version"), F.col("lines").alias("_run_lines"))
    mark, few = F.xxhash64("doc_id", F.xxhash64("text")), runs.count() <= BROADCAST_RUNS
    marks = runs.select(F.xxhash64("_run_doc", "_run_version").alias("_mark"))
    marks = F.broadcast(marks) if few else marks
    cut, whole = (docs.join(marks, mark == F.col("_mark"), how) for how in ("left_semi", "left_anti"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_run_lines", i)), "\n")
    # Only texts with a run to cut are shuffled.
    return (cut.join(runs, (F.col("doc_id") == F.col("_run_doc")) & (F.xxhash64("text") == F.col("_run_version")), "left")
            .withColumns({"text": F.when(F.col("_run_lines").isNull(), F.col("text")).otherwise(left),
                          "n_lines_removed": F.coalesce(F.size("_run_lines"), F.lit(0)).cast("long")})
            .drop("_run_doc", "_run_version", "_run_lines")
            .union(whole.withColumn("n_lines_removed", F.lit(0).cast("long"))))


def with_text_left(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without repeated runs, and without the documents of which nothing is left."""
    cut = without_repeated_runs(docs, min_words)
    return cut.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("n_lines_removed")


def line_run_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its repeated line runs deleted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeated_runs(docs).select("doc_id", "n_lines_removed", "text")
