"""Exact token counts of texts of any length, by the tokenizer library.

A document longer than one chunk is encoded in overlapping chunks. Two neighbouring chunks are spliced where both
have a token boundary that can't depend on what lies further away; if their overlap holds none, it
is widened. Shorter documents are counted stretch by stretch between blanks, where the tokenizer
never joins anything, so that a word which occurs a thousand times is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portolan.llm.batches import by_size

#: Characters of a chunk; documents with more are encoded in chunks.
CHUNK = 16_384
OVERLAP = 512
#: Stands between stretches that are encoded in one call; a control character that texts hardly hold.
MARK = "\0"
#: Symbols that often end a word.
ENDINGS = frozenset(".,;:!?)")
#: Stretches encoded in one call, and remembered by a task.
JOINED = 256
REMEMBERED = 1_000_000

Offsets = Callable[[str], list[tuple[int, int]]]


def is_stable(text: str, at: int) -> bool:
    """Whether the tokenizer always cuts ``text`` before position ``at``, whatever surrounds the two
    characters there: at white space, and where letters or digits give way to an ASCII symbol."""
    left, right = text[at - 1], text[at]
    return left.isspace() or right.isspace() or (left.isalnum() and right.isascii() and not right.isalnum())


def count_in_chunks(text: str, offsets: Offsets, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, from encodings of overlapping chunks.

    ``offsets`` encodes a text and returns the (start, end) of each token. Tokens are counted up to
    the splice in one chunk and from it in the next. The splice is the last position in the overlap
    where a token ends or starts in both chunks and ``is_stable`` holds. Without one, the next chunk
    starts twice as far back, at worst at the last splice; if even that fails, the chunk grows.
    """
    total, start, end = 0, 0, min(chunk, len(text))
    spans = offsets(text[:end])
    while end < len(text):
        back, grown = overlap, chunk
        while True:
            begin = max(start, end - back)
            stop = min(len(text), end + grown)
            following = [(a + begin, b + begin) for a, b in offsets(text[begin:stop])]
            splice = _splice(text, spans, following, begin, end)
            if splice or begin == start:
                break
            back *= 2
        if not splice:  # nothing before the chunk's end can be relied on: encode on from the last splice
            spans, end = following, stop
            continue
        total += sum(a < splice for a, _ in spans)
        spans = [s for s in following if s[0] >= splice]
        start, end = splice, stop
    return total + len(spans)


def _splice(text: str, left: list, right: list, begin: int, end: int) -> int | None:
    """The last stable position strictly inside the overlap that is a boundary in both encodings."""
    inside = [{p for s in spans for p in s if begin < p < end} for spans in (left, right)]
    crossed = [(a, b) for spans in (left, right) for a, b in spans if b > begin and a < end and b - a > 1]
    for p in sorted(inside[0] & inside[1], reverse=True):
        if is_stable(text, p) and not any(a < p < b for a, b in crossed):
            return p
    return None


class Counter:
    """Counts tokens of texts with one tokenizer, remembering the counts of stretches between blanks."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = self.ids([MARK])[0]
        self.known: dict[str, int] = {}

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        return [n for some in by_size(texts) for n in self._count(some)]

    def _count(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        short = [t.split(" ") if len(t) <= CHUNK else [] for t in texts]
        self.learn(list(set(chain.from_iterable(short)) - self.known.keys()))
        known = self.known.__getitem__
        return [
            sum(map(known, words)) if len(t) <= CHUNK else count_in_chunks(t, self.offsets)
            for t, words in zip(texts, short)
        ]

    def learn(self, new: list[str]) -> None:
        """Count the tokens of new stretches. One that ends in an ASCII symbol after a letter or digit
        has the tokens of its two parts, because the tokenizer always cuts there."""
        cut = [(w[:-1], w[-1]) if len(w) > 1 and w[-1] in ENDINGS and w[-2].isalnum() else (w, "") for w in new]
        parts = list(set(chain.from_iterable(cut)) - self.known.keys())
        self.known.update(zip(parts, self._counts(parts)))
        known = self.known
        known.update((w, known[a] + known[b]) for w, (a, b) in zip(new, cut) if b)

    def _counts(self, parts: list[str]) -> list[int]:
        """Tokens of each part: many are encoded per call, each followed by a mark."""
        if len(self.mark) != 1 or any(MARK in p for p in parts):
            return [len(i) for i in self.ids(parts)]
        groups = [parts[i : i + JOINED] for i in range(0, len(parts), JOINED)]
        ids = self.ids([f" {MARK} ".join([*g, ""]) for g in groups])
        marks = np.flatnonzero(np.array([*chain.from_iterable(ids)], np.int64) == self.mark[0])
        return (np.diff(marks, prepend=-1) - 1).tolist()


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer's .json file, local or in any store that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first().value


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text): its length in UTF-8 and
    its tokens as the library counts them, without begin, end or other added tokens, truncation or
    padding. Special strings inside a text count as the library takes them. A NULL text counts as
    empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = Counter(shared.value)
        for batch in batches:
            counts = counter.count([t or "" for t in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
