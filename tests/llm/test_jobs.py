"""The text jobs over whole tables, each against a plain version that reads the same tables row by row."""

from __future__ import annotations

import base64
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helpers import data_dir
from portolan.llm import jobs
from test_tokenizers import FOLDER, PATTERN

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def assert_same(got, want, columns: int) -> None:
    got, want = (sorted((tuple(r)[:columns] for r in rows), key=repr) for rows in (got, want))
    assert len(got) == len(want) and want
    assert not [(a, b) for a, b in zip(got, want) if a != b][:3]


def test_known_secrets(spark, folder, docs):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)

    def plain(doc_id, text):
        found = [("assign", m) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(k for k, _ in found)
        spans = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in sorted(found, key=lambda s: s[1].start()))
        return doc_id, kinds["assign"], kinds["access"], kinds["hex"], digest(spans)

    assert_same(jobs.secret_spans(spark, folder).collect(), [plain(*d) for d in docs], 5)


def test_near_duplicate_groups(spark, folder, docs):
    def fingerprint(text: str) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))

    prints = np.array([fingerprint(t) for _, t in docs], np.uint64)
    lowest = np.array([i if i is not None else np.inf for i, _ in docs])
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    while True:
        now = np.array([lowest[n].min() for n in near])
        if (now == lowest).all():
            break
        lowest = now
    want = [(i, f"{int(p):016x}", int(c)) for (i, _), p, c in zip(docs, prints, lowest)]
    assert_same(jobs.near_duplicates_by_simhash(spark, folder).collect(), want, 3)


def test_quality_statistics(spark, folder, docs):
    def plain(doc_id, text):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)})
        lines = Counter(x for x in text.split("\n") if WORD.search(x))
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), repeated
        return doc_id, *counts, len(words) < 20 or 100 * repeated > 30 * len(words)

    got = jobs.quality_verdicts(spark, folder).collect()
    assert_same(got, [plain(*d) for d in docs], 7)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_byte_bpe_and_token_totals(spark, folder, docs):
    with open(f"{FOLDER}/byte_bpe_multi_50k.tiktoken", "rb") as f:
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, f.read().splitlines())}
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = [(i, t, library.encode_ordinary(t)) for i, t in docs]
    want = [(i, len(ids), digest(",".join(map(str, ids))), digest(t)) for i, t, ids in encoded]
    assert_same(jobs.byte_bpe_round_trip(spark, folder).collect(), want, 4)
    words = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    sizes = [(i, len(t.encode()), len(words.encode(t, add_special_tokens=False).ids)) for i, t in docs]
    assert_same(jobs.token_totals(spark, folder).collect(), [(*s, s[2] > 2048) for s in sizes], 4)


@pytest.mark.parametrize("job, folds, held, label, bound", [("toxicity_scores", 5, 0, "toxic", 0.5), ("quality_scores", 4, 2, "quality", 0.7)])
def test_classifier_scores(spark, folder, docs, job, folds, held, label, bound):
    got = getattr(jobs, job)(spark, folder).collect()
    assert_same([(r.doc_id, r.held_out) for r in got], [(i, None if i is None else crc32(str(i).encode()) % folds == held) for i, _ in docs], 2)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= bound) for r in got)
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isin(0, 1)).collect()}
    right = [r.predicted == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert np.mean(right) > 0.8


def test_exact_copies(spark, folder, docs):
    groups: dict[str, list] = {}
    for i, t in docs:
        groups.setdefault("".join(WORD.findall(t)), []).append((-len(t), i is None, i))
    want = [(i, min(g)[2], len(g), digest(text)) for text, g in groups.items() for _, _, i in g]
    got = jobs.exact_copies(spark, folder)
    assert_same(got.select("doc_id", "keep_id", "group_size", "text_sha256").collect(), want, 4)
    assert got.where("kept").count() == len(groups)


def test_private_data_and_the_mix(spark, folder, docs):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    replaced = jobs.private_data_replaced(spark, folder)
    assert replaced.columns == table.columns and replaced.count() == len(docs)
    mail = r"[\w.]+@[\w.]+\.(?:com|org|net)\b"
    before = {m for _, t in docs for m in re.findall(mail, t)}
    assert not before & {m for r in replaced.collect() for m in re.findall(mail, r.text or "")}
    mixed, known = jobs.weighted_mix(spark, folder), Counter(docs)
    times = Counter((r.doc_id, r.text or "") for r in mixed.collect())
    assert mixed.columns == table.columns and times and all(n <= 2 * known[d] for d, n in times.items())
