"""Both tokenizers against their libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from portolan.llm import byte_bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts() -> list[str]:
    draw = random.Random(5)
    letters = [*"aab \n\t'stre  é中文123.,!?\x85\x1cß👍́", "<|endoftext|>", "it's"]
    made = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    return [*made, "", " ", "a" * 20_000, "ab" * 5_000, " " * 3_000, "\n" * 999 + "x", "中" * 2_000]


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_equals_the_library(spark, make_docs, ranks):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    texts = [*odd_texts(), None]
    got = byte_bpe.decode(byte_bpe.encode(make_docs(enumerate(texts)), ranks), ranks).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:80]
        assert row.decoded == text.encode()


def test_merging_one_by_one_gives_the_same():
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"aba", b"bab", b"aa"]
    pairs = byte_bpe.PairRanks(*byte_bpe.list_pairs(tokens))
    draw = random.Random(1)
    words = ["".join(draw.choice("ab") for _ in range(draw.randint(1, 12))).encode() for _ in range(500)]
    for word, part in zip(words, _split(byte_bpe.merge(words, pairs))):
        assert part == _merge_slowly(word, tokens) == _split(byte_bpe.merge([word], pairs, one_by_one=True))[0]


def _split(merged):
    ids, counts = merged
    ids, out = ids.tolist(), []
    for n in counts:
        out.append(ids[:n])
        ids = ids[n:]
    return out


def _merge_slowly(word, tokens):
    parts = [bytes([b]) for b in word]
    while True:
        ranks = [(tokens.index(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in tokens]
        if not ranks:
            return [tokens.index(p) for p in parts]
        i = min(ranks)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_token_counts_equal_the_library(spark, make_docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    texts = [*odd_texts(), None, "it's a word, isn't it?  " * 4_000, "\0 a \0b"]
    got = token_counts.count_tokens(make_docs(enumerate(texts)), token_counts.read_tokenizer(spark, path)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:80]
        assert row.n_bytes == len(text.encode())


def test_chunks_are_spliced_without_loss(spark):
    counter = token_counts.Counter(token_counts.read_tokenizer(spark, f"{FOLDER}/word_bpe_49k.json"))
    for text in odd_texts()[:600] + ["unbroken" * 50 + " end " + "1234567890" * 30]:
        want = len(counter.offsets(text))
        assert token_counts.count_in_chunks(text, counter.offsets, chunk=40, overlap=16) == want, text


def test_empty_tables(spark, make_docs, ranks):
    assert byte_bpe.decode(byte_bpe.encode(make_docs([]), ranks), ranks).count() == 0
    assert token_counts.count_tokens(make_docs([]), token_counts.read_tokenizer(spark, f"{FOLDER}/word_bpe_49k.json")).count() == 0
