"""Approximate summaries within their stated error of the exact answers, and the
review scorer's accuracy on held-out reviewed sightings."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from sightline.operators import review
from sightline.plans import analysis, checking_sql, jobs
from tests.matching import duckdb_rows


def _exact(root, name):
    names, rows = duckdb_rows(root, checking_sql.statement(name))
    return names, rows


def test_approx_distinct_checklists_within_five_percent(spark, medium):
    names, exact = _exact(medium, "approx_distinct_checklists")
    want = {(r[0], r[1]): r[2] for r in exact}
    got = {(r[0], r[1]): r[2] for r in analysis.approx_distinct_checklists(spark, medium).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= max(1, 0.05 * want[k]) for k in want)


def test_approx_species_richness_within_five_percent(spark, medium):
    names, exact = _exact(medium, "approx_species_richness")
    want = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r[0], r[1]): (r[2], r[3])
           for r in analysis.approx_species_richness(spark, medium).collect()}
    assert got.keys() == want.keys()
    for k, (species, sightings) in want.items():
        assert got[k][1] == sightings
        assert abs(got[k][0] - species) <= max(1, 0.05 * species)


def test_approx_quantiles_rank_error(spark, medium):
    staged = jobs.stage_observations(spark, medium)
    values = {}
    for r in staged.select("ebird_scientific_name", "individual_count").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = analysis.approx_count_quantiles(spark, medium).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = sorted(values[r["ebird_scientific_name"]])
        n = len(xs)
        assert r["sightings"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_review_scores_separate_held_out_sightings(spark, medium):
    learnt = F.when(F.abs(F.xxhash64("sub_id")) % 10 < 7, F.col(review.LABEL))
    rows = (review.with_label(jobs.stage_observations(spark, medium))
            .withColumn("_outcome", F.col(review.LABEL)).withColumn(review.LABEL, learnt))
    known = F.col(review.LABEL).isNotNull()
    features = review.review_features(rows)
    model = review.fit_review_model(features.filter(known))
    scored = review.fail_probability(model, features.filter(~known & F.col("_outcome").isNotNull()))
    pairs = [(r[0], r[1]) for r in scored.select("fail_probability", "_outcome").collect()]
    positives = [p for p, y in pairs if y == 1.0]
    negatives = sorted(p for p, y in pairs if y == 0.0)
    assert positives and negatives
    # Probability that a failed sighting scores above a passed one (ROC AUC).
    wins = sum(bisect.bisect_left(negatives, p)
               + 0.5 * (bisect.bisect_right(negatives, p) - bisect.bisect_left(negatives, p))
               for p in positives)
    auc = wins / (len(positives) * len(negatives))
    assert auc > 0.55, auc
    # Most reviewed sightings fail or pass for reasons the table does not carry;
    # the learnable signal is the implausible count, so the highest scores must
    # be mostly failures, far above the base rate.
    ranked = sorted(pairs, key=lambda py: -py[0])
    top = ranked[:max(10, len(ranked) // 50)]
    base = len(positives) / len(pairs)
    top_rate = sum(y for _, y in top) / len(top)
    assert top_rate > max(0.6, 2 * base), (top_rate, base)


def test_validity_scores_cover_unreviewed_rows(spark, medium):
    scores = analysis.validity_classifier(spark, medium)
    unreviewed = jobs.stage_observations(spark, medium).filter(
        ~F.coalesce(F.col("is_reviewed"), F.lit(False))).count()
    assert scores.count() == unreviewed
    assert scores.filter((F.col("fail_probability") < 0) | (F.col("fail_probability") > 1)).count() == 0
