"""Synonym resolution against a brute-force walk over a made-up link table."""

from __future__ import annotations

from sightline.operators import audits
from sightline.sources import schemas


def brute_force(links: dict[int, int | None]):
    out = {}
    for start in links:
        path, cur, hops = [start], start, 0
        while True:
            nxt = links[cur]
            if nxt is None or nxt == cur:
                out[start] = (cur, hops, "resolved")
                break
            if nxt not in links:
                out[start] = (cur, hops, "dangling")
                break
            if nxt in path:
                out[start] = (None, hops + 1, "cycle")
                break
            path.append(nxt)
            cur, hops = nxt, hops + 1
    return out


def test_matches_brute_force_walk(spark):
    # Chains of several lengths, a self link, a missing target, a 2-cycle, a
    # 3-cycle with a tail of two, and a record pointing into a chain.
    links = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 6, 7: 99, 8: 7, 10: 11, 11: 10, 20: 21,
             21: 22, 22: 20, 23: 20, 24: 23, 30: 3}
    rows = []
    for key, nxt in links.items():
        row = [None] * len(schemas.TAXONOMY.split(", "))
        row[0], row[2], row[19] = key, nxt, f"species {key}"
        row[5], row[6], row[7], row[8], row[1] = "SPECIES", "ACCEPTED", "Animalia", 1, f"n{key}"
        rows.append(tuple(row))
    taxonomy = spark.createDataFrame(rows, schemas.TAXONOMY)
    got = {r["taxonKey"]: (r["resolved_key"], r["hops"], r["status"], r["resolved_species"])
           for r in audits.synonym_resolution(spark, taxonomy).collect()}
    want = brute_force(links)
    assert set(got) == set(want)
    for key, (resolved, hops, status) in want.items():
        species = None if resolved is None else f"species {resolved}"
        assert got[key] == (resolved, hops, status, species), key
