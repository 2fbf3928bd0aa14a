"""Quality rules for documents, with a verdict per host.

Each document is measured by rules on its words, symbols and lines. Failures are
added up by host; a host's failure rate is shrunk towards the rate of all hosts by
a beta prior estimated from the hosts themselves, so a host with three documents is
not judged on three documents alone. The verdicts are joined back to the documents:

* a document that breaks a base rule (too few words, too much repetition) goes;
* a document that breaks only a host rule (many symbols, many repeated lines) goes
  if it lies further beyond the rule than its host's shrunk failure rate allows. A host
  that fails twice as often as hosts do by the prior is allowed nothing, a usual host half
  the way to a document that consists mostly of symbols or repeated lines, and such a
  document goes on any host;
* a document that breaks no rule stays, whatever its host.

A NULL text has no words, so it breaks the base rule. Documents without a host are
never judged by a host verdict, so only the last of these limits holds for them. Repeated rows are measured and judged each by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.work import SPACE, read_table, stored, words_of

#: Length in words of the windows in which repetition is sought.
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: A document with more than this percentage of symbols or repeated lines goes on any host.
MOST = 50


def repeated_words(windows):
    """Words that lie in windows whose hash occurs twice or more.

    Sorted by hash, equal windows are neighbours. Taking their start positions in
    order, each start adds the words up to the next start, at most a whole window.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def starts(ordered):
        twice = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"])
                         | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at):
        added = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - p))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    # A one-element array binds a value to a lambda variable, so it is computed once.
    positions = F.get(F.transform(F.array(pairs), starts), F.lit(0))
    total = F.get(F.transform(F.array(positions), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total)


def measure(docs: DataFrame, host: str = "source", carried: list[str] | None = None) -> DataFrame:
    """One row per document with its host and its measures.

    ``document`` is a struct of the ``carried`` columns, doc_id alone unless told otherwise.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(F.struct(*(carried or ["doc_id"])).alias("document"), F.col(host).alias("host"), text.alias("text"),
                        words_of(F.col("text")).alias("words"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW)])))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ready = split.select(
        "document", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", f"{SPACE}+", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"))
    return ready.select(
        "document", "host", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"))


def with_failures(measured: DataFrame, min_words: int = 20, max_repeat_pct: int = 30,
                  max_symbol_pct: int = 10, max_dup_line_pct: int = 30) -> DataFrame:
    """Adds ``base_failed``, ``host_rule_failed`` and ``excess`` to measured documents.

    ``excess`` tells how far a document is beyond the host rules: 0 at their limits, 1 at ``MOST``.
    """
    def beyond(part, whole, limit):
        whole = F.greatest(F.col(whole), F.lit(1))
        return (100 * F.col(part) - limit * whole) / (max(MOST - limit, 1) * whole)

    base = ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
    soft = ((100 * F.col("n_symbols") > max_symbol_pct * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > max_dup_line_pct * F.col("n_lines")))
    excess = F.greatest(beyond("n_symbols", "word_chars", max_symbol_pct), beyond("n_dup_lines", "n_lines", max_dup_line_pct))
    return measured.withColumns({"base_failed": base, "host_rule_failed": soft, "excess": excess})


def host_verdicts(judged: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``allowed``, the excess it may have.

    Nothing is allowed from twice the prior's mean on, nor from ``max_failure_rate`` on.
    """
    failed = (F.col("base_failed") | F.col("host_rule_failed")).cast("long")
    hosts = stored(judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed")), "hosts")
    alpha, beta = beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    worst = min(2 * alpha / (alpha + beta), max_failure_rate)
    return hosts.select("host", "n_docs", "n_failed", rate.alias("failure_rate"),
                        F.greatest(1 - rate / worst, F.lit(0.0)).alias("allowed"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters of the beta distribution that fits the hosts' rates, by moments.

    The spread that hosts of these sizes would show by chance alone is taken off
    first. One summed row reaches the driver. Without hosts or without failures
    the prior is that of one document with the overall rate.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    row = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.count("*"),
                    F.sum(F.col("n_docs") * rate * rate)).first()
    docs, failed, count, squares = (float(x or 0) for x in row)
    mean = failed / docs if docs else 0.5
    if not docs or not 0 < mean < 1:
        return max(mean, 1e-3), max(1 - mean, 1e-3)
    spread = squares / docs - mean * mean - mean * (1 - mean) * count / docs
    strength = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1e4)
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, host: str = "source", carried: list[str] | None = None, **thresholds) -> DataFrame:
    """Measures, host rate and ``kept`` for every document, which is told as in ``measure``."""
    judged = stored(with_failures(measure(docs, host, carried), **thresholds), "measures")
    hosts = host_verdicts(judged).select("host", "failure_rate", "allowed")
    sent_away = F.col("host_rule_failed") & (F.col("excess") > F.coalesce("allowed", F.lit(1.0)))
    return judged.join(hosts, "host", "left").withColumn("kept", ~F.col("base_failed") & ~sent_away)


def only_kept(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return judge(docs, host, docs.columns).where("kept").select("document.*")


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and measures of every stored document."""
    return judge(read_table(spark, root, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host", "failure_rate")
