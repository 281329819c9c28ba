"""Document quality by attention over passages.

Only whole documents carry labels, while their faults may sit in a few passages. Every passage is
encoded, a gated attention weighs the passages, and the weighted mean is scored. The weights are
learned from the documents' labels alone (attention-based multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.labelled import FITTED_ROWS, labelled_sample

#: Words of a passage; the last one of a document may be shorter.
PASSAGE_WORDS = 64
#: Bytes encoded at once, which bounds memory for very long texts.
ENCODED_AT_ONCE = 1 << 24
#: Most passages of a document that the model is fitted on; all count when it is scored.
FITTED_PASSAGES = 64
#: Width of a passage's encoding and of the attention.
WIDTH, ATTENTION = 16, 8
GOOD_FROM = 0.7
#: Byte classes counted in a passage: 0 others, 1 capitals, 2 digits, 3 full stops and commas, 4 other marks, 5 symbols, 6 bars, 7 white space.
CLASS = np.zeros(256, np.uint8)
for _class, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?:;\"'()-", b"#$%&*+/<=>@[\\]^_`{}~", b"|", b" \t\n\v\f\r"), 1):
    CLASS[list(_members)] = _class
FEATURES = 11


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Where the words begin in a text of these byte classes."""
    solid = codes != 7
    return np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))


def passages(text: bytes) -> np.ndarray:
    """A row of features per passage of a UTF-8 text: shares of the byte classes, word length, and how
    many words differ from all others and from the one before. A text without words is one passage of
    zeros."""
    codes = CLASS[np.frombuffer(text, np.uint8)]
    solid, starts = codes != 7, word_starts(codes)
    if not len(starts):
        return np.zeros((1, FEATURES))
    passage = np.arange(len(starts)) // PASSAGE_WORDS
    n = int(passage[-1]) + 1
    heads = starts[::PASSAGE_WORDS]
    owner = np.repeat(np.arange(n), np.diff(np.append(heads, len(text))))
    classes = np.bincount(owner * 8 + codes[heads[0] :], minlength=8 * n).reshape(n, 8).astype(float)
    body = np.frombuffer(text, np.uint8)[starts[0] :].astype(np.uint64)
    place = np.arange(len(body), dtype=np.uint64) - np.repeat(
        (starts - starts[0]).astype(np.uint64), np.diff(np.append(starts, len(text)))
    )
    mixed = np.where(solid[starts[0] :], (body + np.uint64(1)) * (place * np.uint64(2) + np.uint64(0x9E3779B1)) ** 2, 0).astype(np.uint64)
    word = np.add.reduceat(mixed, starts - starts[0])
    words = np.bincount(passage, minlength=n)
    order = np.lexsort((word, passage))
    new = np.concatenate([[True], (word[order[1:]] != word[order[:-1]]) | (passage[order[1:]] != passage[order[:-1]])])
    distinct = np.bincount(passage[order][new], minlength=n)
    again = np.bincount(passage[1:][word[1:] == word[:-1]], minlength=n)
    letters = np.maximum(classes[:, :7].sum(1), 1)
    return np.column_stack([classes[:, :7] / letters[:, None], letters / words / 10, distinct / words, again / words, np.log(words) / 4])


def encode_passages(text: bytes) -> np.ndarray:
    """``passages`` of a text of any length, in blocks of whole passages. A block starts with the last passage
    of the one before, as a passage's first word is compared with the word before it."""
    parts, at, known, size = [], 0, 0, ENCODED_AT_ONCE
    while len(text) - at > size:
        heads = word_starts(CLASS[np.frombuffer(text, np.uint8, size, at)])[::PASSAGE_WORDS]
        if len(heads) < 2 + known:  # not even one more whole passage
            size *= 2
            continue
        parts.append(passages(text[at : at + heads[-1]])[known:])
        at, known, size = at + int(heads[-2]), 1, ENCODED_AT_ONCE
    return np.concatenate([*parts, passages(text[at:])[known:]])


def some_passages(rows: np.ndarray, most: int = FITTED_PASSAGES) -> np.ndarray:
    """Up to ``most`` passages of a document, drawn at random but alike on every run."""
    if len(rows) <= most:
        return rows
    return rows[np.sort(np.random.default_rng(len(rows)).choice(len(rows), most, replace=False))]


class Attention:
    """The model: standardised features, an encoder, gated attention and a logistic score. All
    parameters lie in one dictionary of arrays."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 3) -> None:
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = mean, scale
        self.p = {
            "encode": draw(0, FEATURES**-0.5, (FEATURES, WIDTH)), "shift": np.zeros(WIDTH),
            "content": draw(0, WIDTH**-0.5, (WIDTH, ATTENTION)), "gate": draw(0, WIDTH**-0.5, (WIDTH, ATTENTION)),
            "weigh": draw(0, ATTENTION**-0.5, ATTENTION), "score": draw(0, WIDTH**-0.5, WIDTH), "bias": np.zeros(1),
        }

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of documents whose passages are the rows of ``x`` from each of ``starts`` on, after
        the values that ``gradient`` needs."""
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["shift"])
        content, gate = np.tanh(h @ p["content"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = (content * gate) @ p["weigh"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return x, h, content, gate, a, z, sizes, 1 / (1 + np.exp(-(z @ p["score"] + p["bias"][0])))

    def gradient(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        p = self.p
        x, h, content, gate, a, z, sizes, score = self.forward(x, starts)
        d = (score - y) / len(y)
        dz = np.repeat(d[:, None] * p["score"], sizes, axis=0)
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        dc, dg = de[:, None] * p["weigh"] * gate * (1 - content**2), de[:, None] * p["weigh"] * content * gate * (1 - gate)
        dh = (a[:, None] * dz + dc @ p["content"].T + dg @ p["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh, "shift": dh.sum(0), "content": h.T @ dc, "gate": h.T @ dg,
            "weigh": (content * gate).T @ de, "score": z.T @ d, "bias": np.array([d.sum()]),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, steps: int = 800, size: int = 512, seed: int = 5) -> None:
        """Adam over random batches of ``size`` documents."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for t in range(1, steps + 1):
            some = draw.choice(len(bags), min(size, len(bags)), replace=False)
            chosen = [bags[i] for i in some]
            starts = np.cumsum([0, *map(len, chosen[:-1])])
            for k, g in self.gradient(np.concatenate(chosen), starts, y[some]).items():
                g = g + 1e-4 * self.p[k]
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g**2
                self.p[k] = self.p[k] - 0.02 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)


def encode_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``passages``: the features of up to ``FITTED_PASSAGES`` passages in
    one flat array."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([some_passages(encode_passages(t.as_py() or b"")).ravel() for t in texts], pa.list_(pa.float64()))

    encode = F.arrow_udf(run, "array<double>").asNondeterministic()
    return docs.select(*keep, encode(F.col("text").cast("binary")).alias("passages"))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = FITTED_ROWS) -> Attention:
    """The model fitted to ``labels`` (doc_id, quality) of up to ``rows`` documents for which ``learn``
    holds, and up to ``FITTED_PASSAGES`` passages of each. Without any it scores every document alike."""
    sample = encode_documents(labelled_sample(docs, labels, "quality", learn, rows), "label").toPandas()
    bags = [np.asarray(p, float).reshape(-1, FEATURES) for p in sample["passages"]]
    every = np.concatenate([*bags, np.zeros((1, FEATURES))])
    model = Attention(every.mean(0), every.std(0) + 1e-3)
    if bags:
        model.fit(bags, sample["label"].to_numpy(float))
    else:
        model.p["score"] = np.zeros(WIDTH)
    return model


def score_quality(docs: DataFrame, model: Attention) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the probability of good quality. A
    NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                model.forward(encode_passages(t.as_py() or b""), np.zeros(1, int))[-1][0] for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
