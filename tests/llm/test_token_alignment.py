"""Token alignment against both libraries on whole texts."""

from __future__ import annotations

import functools
import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from portolan.llm import jobs, token_alignment
from portolan.llm.token_alignment import Fragment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def odd_texts():
    draw = random.Random(8)
    letters = [*"aab \n\t'stre  é中文123.,!?\x85\x1c\rß👍\0", "<|endoftext|>", "it's", "<0x41>", "</s>", " the", "\n\n", "▁"]
    texts = ["".join(draw.choice(letters[:-1]) for _ in range(draw.randint(0, 80))) for _ in range(500)]
    return [*texts, "with ▁ inside", "", " ", "\n", "中" * 500, "many words in one long text, again and again. " * 60, " " * 300, None]


@pytest.fixture(scope="module")
def plain():
    """(ids of A, ids of B, groups) of a text, from its whole encodings; without tokens, three empty lists."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    letter = {c: i for i, c in enumerate(token_alignment._byte_letters())}

    def align(text):
        if not text:
            return [], [], []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letter[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return [], [], []
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        groups, i, k = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            j, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((ids_a[i:j], ids_b[k:m]))
            i, k = j, m
        return ids_a, ids_b, groups

    return align


def as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@pytest.mark.parametrize("size", [token_alignment.RANGE, 25])
def test_groups_equal_those_of_whole_texts(spark, make_docs, plain, size):
    texts = odd_texts()
    files = [token_alignment.read_file(spark, p) for p in (A, B)]
    got = token_alignment.score_links(token_alignment.align_tokens(make_docs(enumerate(texts)), *files, size=size)).collect()
    want = [plain(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for *_, groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(got) == len(texts)
    for r in got:
        ids_a, ids_b, groups = want[r.doc_id]
        assert r.groups == as_text(groups), repr(texts[r.doc_id])
        links = [(a[-1], b[-1]) for a, b in groups]
        assert (r.n_a, r.n_b, r.n_links) == (len(ids_a), len(ids_b), len(links))
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == most[x[1]] for x in links)


def test_fragments_join_in_any_order():
    draw = random.Random(4)
    for _ in range(200):
        total = draw.randint(1, 40)
        ends = [sorted({*draw.sample(range(1, total + 1), draw.randint(0, total)), total}) for _ in "ab"]
        ids = [np.array([draw.randint(0, 99) for _ in e]) for e in ends]
        ends = [np.array(e) for e in ends]
        cuts = [0, *sorted(draw.sample(range(total + 1), draw.randint(0, min(4, total)))), total]

        def piece(low, high):
            inside = [(e > low) & (e <= high) for e in ends]
            return token_alignment.fragment(*[v for i, e, m in zip(ids, ends, inside) for v in (i[m], e[m])])

        pieces = [piece(a, b) for a, b in zip(cuts, cuts[1:])]
        left = functools.reduce(lambda x, y: x + y, pieces, Fragment())
        right = functools.reduce(lambda x, y: y + x, reversed(pieces), Fragment())
        assert left == right == piece(0, total)


def test_job_gives_digests(spark, make_docs, plain, tmp_path):
    texts = ["The first text.", None, "", "a ▁ b", "The second text."]
    make_docs(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        groups = plain(text)[2]
        assert got[i].groups_sha256 == (hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else "")
        assert got[i].n_groups == got[i].n_links == len(groups)


def test_no_documents(spark, make_docs):
    files = [token_alignment.read_file(spark, p) for p in (A, B)]
    assert token_alignment.score_links(token_alignment.align_tokens(make_docs([]), *files)).count() == 0
