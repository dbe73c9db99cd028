from __future__ import annotations

import random

import xxhash
from rows import ODD, WORD, documents

from moodline.llm import queries, simhash


def plain_fingerprint(text, shingle=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=3):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    ordered = sorted(prints)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def check(docs, rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    root = plain_components(set(prints.values()))
    first = {}
    for i, p in prints.items():
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, first.get(root[p])) for i, p in prints.items()}


def test_odd_rows(spark):
    rows = [r for r in ODD if r[0] != 10]
    check(documents(spark, rows, extra=True), rows)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_whole_table(spark, odd):
    docs = queries.documents(spark, odd)
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_links_join_crowded_groups(spark):
    """Thousands of fingerprints around a few centres: groups far above the limit, and chains of links."""
    rng = random.Random(5)
    prints = set()
    for centre in (rng.getrandbits(64) for _ in range(3)):
        for _ in range(900):
            prints.add(centre ^ sum({1 << rng.randrange(18) for _ in range(rng.randrange(6))}))
    prints |= {rng.getrandbits(64) for _ in range(300)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))
    found = [(r.x % (1 << 64), r.y % (1 << 64)) for r in links.collect()]
    assert all((x ^ y).bit_count() <= 3 for x, y in found)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for x, y in found:
        root[find(x)] = find(y)
    expected = plain_components(prints)
    assert len({(find(p), expected[p]) for p in prints}) == len(set(expected.values())) == len({find(p) for p in prints})
