import numpy as np
import xxhash

from hustings.llm.components import connected_components
from hustings.llm.simhash import fingerprint, group_near_duplicates, link_fingerprints


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_fingerprint_follows_its_definition():
    assert fingerprint(None) == fingerprint(" \n\t") == 0
    assert fingerprint("One  two") == xxhash.xxh64_intdigest("one two", 42)
    text = "É b c D e f É b c D"
    w = ["É", "b c", "d", "e", "f", "É", "b c", "d"]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    values = {int(v) for v in rng.integers(0, 1 << 63, 300)}
    for centre in list(values)[:6]:
        for _ in range(80):
            v = centre
            for bit in rng.integers(0, 64, rng.integers(1, 7)):
                v ^= 1 << int(bit)
            values.add(v)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.a, r.b) for r in link_fingerprints(df).collect()}
    assert plain_components(signed, got) == plain_components(signed, near)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = plain_components({n for e in edges for n in e}, edges)
    assert got == want


def test_groups_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base + " end"), (9, None), (8, ""), (8, ""), (1, "quite another text here"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as component_id")
    got = sorted((r.doc_id or -1, r.component_id) for r in group_near_duplicates(docs).collect())
    assert got == [(-1, 3), (1, 1), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8)]
    assert group_near_duplicates(docs.limit(0)).count() == 0
