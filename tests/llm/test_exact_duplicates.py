"""Exact duplicates against a plain grouping of all texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from portolan.llm import exact_duplicates, jobs


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return {key: (min(found)[3], len(found)) for key, found in groups.items()}


def check(rows, got):
    want = expected(rows)
    kept = {}
    assert len(got) == len(rows)
    texts = {(doc_id, hashlib.sha256(re.sub("[ \t-\r]", "", text or "").encode()).hexdigest()) for doc_id, text in rows}
    for r in got:
        assert (r.doc_id, r.text_sha256) in texts
        kept.setdefault(r.text_sha256, []).append(r)
    for text, (keep_id, size) in want.items():
        group = kept.pop(hashlib.sha256(text.encode()).hexdigest())
        assert {(r.keep_id, r.group_size) for r in group} == {(keep_id, size)} and len(group) == size
        assert [r.doc_id for r in group if r.kept] == [keep_id]
    assert not kept


def odd_rows():
    draw = random.Random(3)
    words = ["a", "b ", "é", " ", "中\n", "\x1c", "x" * 500]
    rows = [(i, "".join(draw.choice(words) for _ in range(draw.randint(0, 4)))) for i in range(400)]
    rows += [(1000 + i, "one text with many copies" + " " * (i % 3)) for i in range(300)]
    rows += [(None, "no id"), (None, "no id"), (7, "no id "), (2000, None), (2001, ""), (2002, " \n"), (5, "same row"), (5, "same row"), (2003, "long " * 200_000)]
    return rows


@pytest.mark.parametrize("in_memory", [exact_duplicates.IN_MEMORY, 600])
def test_groups_equal_a_plain_grouping(spark, make_docs, in_memory):
    rows = odd_rows()
    check(rows, exact_duplicates.find_duplicates(make_docs(rows).repartition(5), in_memory).collect())


def test_spilled_texts_are_grouped_once():
    texts = [str(i % 300).encode() * 9 for i in range(3000)]
    groups = list(exact_duplicates.group_texts((exact_duplicates.Record(t, 1, len(t), i, i) for i, t in enumerate(texts)), in_memory=50))
    assert sorted((g.text, g.rows, g.doc_id) for g in groups) == sorted((t, 10, i) for i, t in enumerate(texts[:300]))


def test_texts_with_equal_hashes_stay_apart():
    table = exact_duplicates.TextTable()
    for text in (b"one", b"two", b"three"):
        at = table.find(text, 5)
        assert table.slots[at] < 0
        table.put(at, text, 5)
    assert [table.slots[table.find(t, 5)] for t in (b"one", b"two", b"three")] == [0, 1, 2]


def test_job_reads_the_whole_table(spark, make_docs, tmp_path):
    rows = odd_rows()
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.exact_copies(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    check(rows, got.collect())


def test_no_documents(spark, make_docs):
    assert exact_duplicates.find_duplicates(make_docs([])).count() == 0
