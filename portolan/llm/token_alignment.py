"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers cut a text into tokens. Where a token of each ends at the same byte, a group of tokens
ends. A long text is cut into byte ranges, which many tasks encode. Each range yields a fragment: the
tokens up to its first common end (an open head), closed groups, and the tokens after its last common
end (an open tail). Joining fragments is associative, so a tree of joins puts long documents together.

The first tokenizer must be a byte-level BPE that splits off words with the blank before them, the
second a sentencepiece model that puts a blank before the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portolan.llm.batches import by_size, tidy
from portolan.sources.sinks import stage_table

#: Characters of a byte range, how many ranges one join takes, and stretches that a task remembers.
RANGE = 32_768
JOINED = 16
REMEMBERED = 250_000
#: Characters encoded in one call, and of texts handled together.
AT_ONCE = 1 << 16
TOGETHER = 1 << 20
#: A stretch begins at a blank or line feed after a character that isn't white space. Both tokenizers
#: always cut there, so equal stretches have equal tokens.
STRETCH = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
CUT = re.compile(r"(?<=\S)[ \n]")
FRAGMENT = "n_a long, n_b long, sound boolean, links array<long>, head_a string, head_b string, closed string, tail_a string, tail_b string"
ALIGNED = "doc_id long, n_a long, n_b long, pairs array<long>, times array<int>, groups string"


@dataclass(frozen=True)
class Fragment:
    """The groups of a byte range. Tokens are decimal ids joined by commas. ``links`` holds the last
    tokens of each group that ends here, as ``id of A << 32 | id of B``; without one, all tokens are in
    the head. ``sound`` tells whether the tokens of both give back the text."""

    n_a: int = 0
    n_b: int = 0
    sound: bool = True
    links: bytes = b""
    head_a: str = ""
    head_b: str = ""
    closed: str = ""
    tail_a: str = ""
    tail_b: str = ""

    def __add__(self, right: Fragment) -> Fragment:
        both = self.n_a + right.n_a, self.n_b + right.n_b, self.sound and right.sound, self.links + right.links
        if not self.links:
            return Fragment(*both, _join(",", self.head_a, right.head_a), _join(",", self.head_b, right.head_b), right.closed, right.tail_a, right.tail_b)
        open_a, open_b = _join(",", self.tail_a, right.head_a), _join(",", self.tail_b, right.head_b)
        if not right.links:
            return Fragment(*both, self.head_a, self.head_b, self.closed, open_a, open_b)
        return Fragment(*both, self.head_a, self.head_b, _join(";", self.closed, f"{open_a}|{open_b}", right.closed), right.tail_a, right.tail_b)

    def groups(self) -> str:
        """All groups of a whole text, such as ``a1,a2|b1;a3|b2``; empty if it isn't sound."""
        return _join(";", f"{self.head_a}|{self.head_b}", self.closed) if self.links and self.sound else ""


def _join(mark: str, *parts: str) -> str:
    return mark.join(p for p in parts if p)


def fragment(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """The fragment of a byte range, given the tokens that end in it and where each ends."""
    cuts_a, cuts_b, links, a, b = _common(ids_a, ends_a, ids_b, ends_b)
    parts = [(",".join(a[i:j]), ",".join(b[k:m])) for i, j, k, m in zip([0, *cuts_a], [*cuts_a, len(a)], [0, *cuts_b], [*cuts_b, len(b)])]
    (head_a, head_b), *closed, (tail_a, tail_b) = parts if len(parts) > 1 else [*parts, ("", "")]
    return Fragment(len(a), len(b), True, links.tobytes(), head_a, head_b, ";".join(map("|".join, closed)), tail_a, tail_b)


def _common(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray) -> tuple:
    """How many tokens of each come before each common end, the links there, and all ids as text."""
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    cuts_a, cuts_b = np.searchsorted(ends_a, common) + 1, np.searchsorted(ends_b, common) + 1
    links = ids_a[cuts_a - 1].astype(np.int64) << 32 | ids_b[cuts_b - 1]
    return cuts_a.tolist(), cuts_b.tolist(), links, list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, local or in any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


class Aligner:
    """Encodes text with both tokenizers. Stretches of text are encoded once and remembered."""

    def __init__(self, file_a: bytes, file_b: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        self.a = Tokenizer.from_str(file_a.decode())
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=file_b)
        byte_of = {c: b for b, c in enumerate(_byte_letters())}
        names = {i: t for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.bytes_a = [bytes(byte_of.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        plain = [p for i, p in enumerate(pieces) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        if any(re.search("[^▁\\s][▁\n]", p) for p in plain):
            raise ValueError("the sentencepiece model joins words with the blank after them")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array([len(t) for t in bs], np.int64) for bs in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple] = {}

    def fragments(self, texts: list[str]) -> list[Fragment]:
        """The fragments of ranges that begin and end where stretches do."""
        return [f for some in by_size(texts, TOGETHER) for f in self._fragments(some)]

    def _fragments(self, texts: list[str]) -> list[Fragment]:
        cut = [STRETCH.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        self.learn([s for s in set(chain.from_iterable(cut)) if s not in known])
        return [self._fragment([*map(self.known.__getitem__, c)]) if c else Fragment() for c in cut]

    @staticmethod
    def _fragment(stretches: list[tuple]) -> Fragment:
        n_a, n_b, sound, links, groups = zip(*stretches)
        if not all(sound):
            return Fragment(sound=False)
        head, _, closed = ";".join(groups).partition(";")
        return Fragment(sum(n_a), sum(n_b), True, b"".join(links), *head.split("|"), closed)

    def learn(self, new: list[str]) -> None:
        some: list[str] = []
        size = 0
        for s in new:
            some.append(s)
            size += len(s)
            if size >= AT_ONCE or s[-1].isspace():  # white space at the end of a text: nothing may follow it
                self._learn(some)
                some, size = [], 0
        if some:
            self._learn(some)

    def _learn(self, new: list[str]) -> None:
        """Encode stretches in one go, after a first one that takes the model's own blank. If that doesn't
        give back their bytes, halves are tried until the unsound ones stand alone."""
        text = " a" + "".join(new)
        ids_a = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        ids_b = np.array(self.b.encode(text[1:]), np.int64)
        raw = text.encode()
        if not all(b"".join(map(table.__getitem__, ids.tolist())) == raw for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            if len(new) == 1:
                self.known[new[0]] = (0, 0, False, b"", "")
            else:
                self._learn(new[: len(new) // 2])
                self._learn(new[len(new) // 2 :])
            return
        ends_a, ends_b = np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b])
        cuts_a, cuts_b, links, a, b = _common(ids_a, ends_a, ids_b, ends_b)
        groups = [
            f"{a[i]}|{b[k]}" if j - i == m - k == 1 else f"{','.join(a[i:j])}|{','.join(b[k:m])}"
            for i, j, k, m in zip([0, *cuts_a], cuts_a, [0, *cuts_b], cuts_b)
        ]
        edges = 2 + np.cumsum([0, *(len(s.encode()) for s in new)])
        at = (np.searchsorted(ends_a[np.array(cuts_a) - 1], edges) + 1).tolist()
        for s, i, j in zip(new, at, at[1:]):
            self.known[s] = (cuts_a[j - 1] - cuts_a[i - 1], cuts_b[j - 1] - cuts_b[i - 1], True, links[i:j].tobytes(), ";".join(groups[i:j]))


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters for
    themselves, the others in order from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def ranges(text: str, size: int) -> list[str]:
    """``text`` cut where stretches begin, into ranges of at least ``size`` characters."""
    cuts, at = [0], 0
    while found := CUT.search(text, at + size):
        at = found.start()
        cuts.append(at)
    return [text[i:j] for i, j in zip(cuts, [*cuts[1:], len(text)])]


def _finished(doc_id: int | None, whole: Fragment) -> tuple:
    if not whole.sound:
        whole = Fragment()
    pairs, times = np.unique(np.frombuffer(whole.links, np.int64), return_counts=True)
    return doc_id, whole.n_a, whole.n_b, pairs, times, whole.groups()


def align_tokens(docs: DataFrame, file_a: bytes, file_b: bytes, size: int = RANGE) -> DataFrame:
    """(doc_id, n_a, n_b, pairs, times, groups) for every row of ``docs`` (doc_id, text).

    ``groups`` lists the groups of a blank and the text as ``a1,a2|b1;a3|b2``, by the ids of both
    tokenizers. ``pairs`` are the distinct links (``id of A << 32 | id of B`` of tokens that end together)
    and ``times`` how often each occurs. A NULL or empty text has no tokens, and neither has one whose
    bytes either tokenizer doesn't give back. Texts over ``size`` characters are cut into ranges that
    many tasks share.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((file_a, file_b))
    part = pa.schema([("key", pa.int64()), ("part", pa.int64()), ("range", pa.string())])
    done = pa.schema(
        [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())), ("groups", pa.string())]
    )
    first = pa.schema([*part, *done])
    piece = pa.schema(
        [("key", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("sound", pa.bool_()),
         ("links", pa.list_(pa.int64())), *[(n, pa.string()) for n in ("head_a", "head_b", "closed", "tail_a", "tail_b")]]
    )

    def short_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align short texts; cut long ones."""
        aligner, key = Aligner(*shared.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                ids, texts = (c.to_pylist() for c in batch.slice(start, 250).columns)
                cut = [ranges(" " + t, size) if t else [""] for t in texts]
                whole = iter(aligner.fragments([c[0] for c in cut if len(c) == 1]))
                rows = []
                for doc_id, c in zip(ids, cut):
                    if len(c) > 1:
                        key += 1
                        rows += [(key, i, r, doc_id, *[None] * 5) for i, r in enumerate(c)]
                    else:
                        rows.append((None, None, None, *_finished(doc_id, next(whole))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), first)], schema=first)

    def row_of(key: int, place: int, doc_id: int | None, f: Fragment) -> pa.RecordBatch:
        row = (key, place, doc_id, f.n_a, f.n_b, f.sound, np.frombuffer(f.links, np.int64), f.head_a, f.head_b, f.closed, f.tail_a, f.tail_b)
        return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, piece)], schema=piece)

    def encode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for key, place, doc_id, text in zip(*batch.columns):
                yield row_of(key.as_py(), place.as_py(), doc_id.as_py(), *aligner.fragments([text.as_py()]))

    def joined(table: pa.Table) -> Fragment:
        whole = Fragment()
        for row in table.sort_by("part").to_pylist():
            whole += Fragment(row["n_a"], row["n_b"], row["sound"], np.array(row["links"], np.int64).tobytes(), *[row[n] for n in piece.names[7:]])
        return whole

    def join(table: pa.Table) -> pa.Table:
        """Neighbouring fragments of a document become one."""
        return pa.Table.from_batches([row_of(table["key"][0].as_py(), table["part"][0].as_py() // JOINED, table["doc_id"][0].as_py(), joined(table))])

    def finish(table: pa.Table) -> pa.Table:
        """The last fragments of a document become its groups."""
        row = _finished(table["doc_id"][0].as_py(), joined(table))
        return pa.table([pa.array([v], t.type) for v, t in zip(row, done)], schema=done)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    begun = stage_table(texts.mapInArrow(tidy(short_texts), f"key long, part long, range string, {ALIGNED}"), "aligned-tokens")
    cut = begun.where(F.col("key").isNotNull()).select("key", "part", "doc_id", "range")
    short = begun.where(F.col("key").isNull()).select(*done.names)
    last = cut.agg(F.max("part")).first()[0]
    if last is None:
        return short
    kind = f"key long, part long, doc_id long, {FRAGMENT}"
    pieces = cut.repartition("key", "part").mapInArrow(tidy(encode_ranges), kind)
    while last >= JOINED:
        pieces = pieces.groupBy("key", F.expr(f"part div {JOINED}")).applyInArrow(join, kind)
        last //= JOINED
    return short.unionByName(stage_table(pieces.groupBy("key").applyInArrow(finish, ALIGNED), "aligned-long-texts"))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (pairs, times and others) without these two, but with ``n_links``, how many links a row
    has, ``count_sum``, how often each of them occurs in all rows, added up, and ``n_best``, those of its
    links that are the most frequent one of their B token, ties included.

    The counts go to every task. They are bounded by the vocabularies: of two tokens that end together,
    one is an ending of the other, so there are at most as many pairs as both vocabularies have bytes.
    """
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    numbered = aligned.withColumn("__row", F.monotonically_increasing_id())
    each = numbered.select("__row", *others, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    counts = each.where("link IS NOT NULL").groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    known = F.broadcast(counts.withColumn("best", (F.col("count") == most).cast("int")))
    times = F.col("link.times")
    sums = {"n_links": times, "n_best": times * F.col("best"), "count_sum": times * F.col("count")}
    return (
        each.join(known, F.col("link.pairs") == F.col("pair"), "left").groupBy("__row", *others)
        .agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("long").alias(n) for n, v in sums.items()]).drop("__row")
    )
