"""Material lineage against a brute-force walk over small invented job graphs,
including a cycle and a pack that feeds the job that made it."""

from __future__ import annotations

from collections import deque

from timbertrace.operators.lineage import material_lineage

from .helpers import table

# (id, job it fed, job that made it, purchased?)
PACKS = [
    (1, 10, None, True), (2, 10, None, True), (3, 20, 10, False), (4, 30, 20, False),
    (5, 10, 30, False), (6, None, 30, False), (7, 40, 40, False), (8, None, 40, False),
    (9, 30, None, True),
]


def brute_force(packs):
    parents = {b: [a for a, fed, _, _ in packs if fed is not None and fed == made and a != b]
               for b, _, made, _ in packs}
    out = {}
    for b in parents:
        seen, queue = {}, deque((p, 1) for p in parents[b])
        while queue:
            a, d = queue.popleft()
            if a in seen or a == b:
                continue
            seen[a] = d
            queue.extend((p, d + 1) for p in parents[a])
        out.update({(b, a): d for a, d in seen.items()})
    return out


def test_lineage_matches_brute_force(spark):
    rows = [{"id": i, "processing_work_id_in": fed, "processing_work_id_out": made,
             "purchase_waybill_id": 1 if bought else None, "wr_created": "2024-01-01 00:00:00"}
            for i, fed, made, bought in PACKS]
    got = {(r.product_id, r.ancestor_id): (r.depth, r.ancestor_purchased)
           for r in material_lineage(table(spark, "product", rows)).collect()}
    bought = {i: b for i, _, _, b in PACKS}
    assert got == {k: (d, bought[k[1]]) for k, d in brute_force(PACKS).items()}
