"""Which species are reported together, estimated from one sketch of fixed size per species.

A sketch divides all checklists by hash into ``BINS`` bins and keeps the least hash of each
bin that the species was reported on. Of the bins that two species fill, they agree in about
the share of their checklists that name both. So species are compared with each other by
their sketches alone, whose number and size do not grow with the sightings, and no pairs are
made within a checklist. With 8192 bins the standard error of the share is at most 0.0056.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 8192
#: Sketches that a task compares with as many others.
BLOCK = 512


def sketches(sightings: DataFrame, min_support: int) -> DataFrame:
    """name, support (distinct checklists) and sketch (array of bins and hashes) of common species."""
    mark = F.xxhash64("sub_id")
    # Hashes are cut to 1 .. 65535: 0 marks an empty bin.
    rows = sightings.select("name", "sub_id", F.pmod(mark, F.lit(BINS)).cast("int").alias("bin"),
                            (1 + F.pmod(F.shiftright(mark, 20), F.lit(65535))).cast("int").alias("hash"))
    support = rows.groupBy("name").agg(F.count_distinct("sub_id").alias("support")).where(F.col("support") >= min_support)
    least = rows.groupBy("name", "bin").agg(F.min("hash").alias("hash"))
    return (least.join(support, "name").groupBy("name", "support")
            .agg(F.collect_list(F.struct("bin", "hash")).alias("sketch")))  # BINS entries at most


def overlaps(sketched: DataFrame, min_overlap: float) -> DataFrame:
    """Pairs (species_a, species_b) with ``overlap``, the estimated share of common checklists."""
    import numpy as np
    import pyarrow as pa

    blocks = max(1, -(-sketched.count() // BLOCK))
    own = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    dealt = (sketched.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "name", "support", "sketch"))

    def compare(key, table):
        low, high = (part.as_py() for part in key)
        names, support, block = table.column("name").to_pylist(), table.column("support").to_numpy(), table.column("own").to_numpy()
        entries = table.column("sketch").combine_chunks()
        bins = np.zeros((len(names), BINS), np.uint16)
        row = np.repeat(np.arange(len(names)), np.diff(entries.offsets.to_numpy()))
        bins[row, entries.values.field("bin").to_numpy()] = entries.values.field("hash").to_numpy()
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        filled = (bins > 0).astype(np.float32)
        both_filled = filled[first] @ filled[second].T
        either = filled[first].sum(1)[:, None] + filled[second].sum(1)[None, :] - both_filled
        others, result = np.where(bins[second] > 0, bins[second], 0), []
        for i, one in enumerate(first):
            full = np.flatnonzero(bins[one])
            equal = np.count_nonzero(others[:, full] == bins[one, full], axis=1)
            share = equal / either[i]
            for j in np.flatnonzero(share >= min_overlap):
                two = second[j]
                # Within a block both orders of a pair come up.
                if names[one].encode() < names[two].encode() or (low != high and names[one] != names[two]):
                    a, b = sorted((one, two), key=lambda n: names[n].encode())
                    result.append((names[a], names[b], int(support[a]), int(support[b]), float(share[j])))
        columns = zip(*result) if result else [[]] * 5
        return pa.table([pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64()))],
                        ["species_a", "species_b", "support_a", "support_b", "overlap"])

    return dealt.groupBy("low", "high").applyInArrow(
        compare, "species_a string, species_b string, support_a long, support_b long, overlap double")


def species_cooccurrence_sketch(staged: DataFrame, stored, min_support: int = 20, min_overlap: float = 0.05) -> DataFrame:
    """Pairs of observed names that are often on the same checklists.

    ``checklists`` estimates the number of checklists with both. ``lift`` compares it with what
    two independent species would share. ``stored`` keeps the table of sketches.
    """
    sightings = staged.where("ebird_scientific_name is not null").select(F.col("ebird_scientific_name").alias("name"), "sub_id")
    total = sightings.agg(F.count_distinct("sub_id")).first()[0]
    found = overlaps(stored(sketches(sightings, min_support)), min_overlap)
    both = F.round(F.col("overlap") * (F.col("support_a") + F.col("support_b")) / (1 + F.col("overlap"))).cast("bigint")
    return found.withColumn("checklists", both).select(
        "species_a", "species_b", "checklists", "support_a", "support_b",
        (F.col("checklists") * F.lit(float(total)) / (F.col("support_a") * F.col("support_b").cast("double"))).alias("lift"))
