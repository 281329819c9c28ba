"""Fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from portolan.llm import near_duplicates
from portolan.llm.components import connected_components


def slow_fingerprint(text: str | None) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_groups_equal_a_comparison_of_all_pairs(make_docs):
    draw = random.Random(2)
    base = [[f"w{draw.randint(0, 999)}" for _ in range(60)] for _ in range(12)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(60)] = "Edited"
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "ONE", "two words", "\xa0", "É x"]
    got = near_duplicates.near_duplicate_groups(make_docs(enumerate(texts))).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got}
    assert prints == {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in got} == slow_groups(prints, 4)


def test_large_blocks_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 8)
    draw = np.random.default_rng(3)
    prints = {i: int(x) for i, x in enumerate(np.unique(draw.integers(0, 2**7, 90) << 40 | draw.integers(0, 4, 90)))}
    frame = spark.createDataFrame([(p,) for p in prints.values()], "fingerprint long")
    links = near_duplicates.close_links(frame, 1, 3)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = slow_groups(prints, 1)
    assert {p: got.get(p, p) for p in prints.values()} == {prints[i]: min(prints[j] for j in want if want[j] == g) for i, g in want.items()}


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"word{i}" for i in range(40))
    docs = make_docs([(3, text), (1, text), (1, text), (7, "another text"), (None, text)])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7]
    assert near_duplicates.drop_near_duplicates(make_docs([])).count() == 0


def test_no_group_is_lost_for_missing_or_repeated_ids(make_docs):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("river", "stone", "cloud"))
    docs = make_docs([(None, one), (None, one), (None, two), (5, three), (5, "something else"), (None, three)])
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == sorted([(three, 5), ("something else", 5)])
    assert sorted(r.text for r in kept if r.doc_id is None) == [one, two]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (None, 3), (9, 9)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
