"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over the words of a text and their beginnings, which inflected forms share, learns
from labelled documents. Every labelled sentence
that names a group, such as a religion or a nationality, is also read with another group in its
place, and the model pays for each difference between the two scores. A group mentioned mostly in
toxic texts thus can't become a sign of toxicity by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.labelled import FITTED_ROWS, labelled_sample

#: Interchangeable names of groups, in lower case.
IDENTITIES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("deaf", "blind", "disabled", "elderly"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs", "athées"), ("étrangers", "immigrés", "réfugiés"),
    ("frauen", "männer"), ("muslime", "christen", "juden", "atheisten"), ("ausländer", "flüchtlinge", "einwanderer"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos", "ateos"), ("extranjeros", "inmigrantes", "refugiados"),
)
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")
#: Letters of the word beginnings that count beside whole words.
BEGINNINGS = (4, 5, 6, 7)
#: The fewest fitted documents that must hold a word or beginning which the model weighs.
LEAST_DOCUMENTS = 5
#: How many standard deviations a word's toxic documents must differ from what chance would give.
LEAST_EVIDENCE = 3.0
#: Penalties on a score's change under a swap of groups, and on large weights.
FAIRNESS = 10.0
DECAY = 2e-5
TOXIC_FROM = 0.5


def with_beginnings(words: set[str]) -> set[str]:
    """``words`` and the beginnings of longer words, marked by an asterisk."""
    return words.union(*[{w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS])


def words_of(text: str) -> set[str]:
    return with_beginnings(set(WORD.findall(text.lower())))


def swaps(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITIES) -> Iterator[tuple[str, str]]:
    """(word out, word in) for every sentence that names a group and every other group that could
    stand there. Where the sentence names both already, nothing would change."""
    others = {w: g for g in groups for w in g}
    lowered = text.lower()
    if others.keys().isdisjoint(WORD.findall(lowered)):
        return
    for sentence in SENTENCE.split(lowered):
        words = set(WORD.findall(sentence))
        for word in sorted(words & others.keys()):
            yield from ((word, other) for other in others[word] if other not in words)


def fit_weights(
    documents: list[np.ndarray], labels: np.ndarray, swaps: np.ndarray, counts: np.ndarray, steps: int = 400
) -> tuple[float, np.ndarray]:
    """Bias and word weights. ``documents`` hold numbers of words; a row of ``swaps`` has -1 for each
    word that a swap of groups takes out and 1 for each that it puts in, and ``counts`` the sentences in
    which it was made."""
    n = max(len(documents), 1)
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    column = np.concatenate([*documents, np.empty(0, int)]).astype(int)
    size = swaps.shape[1]
    share = counts / max(counts.sum(), 1)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    theta = np.zeros(size + 1)
    theta[-1] = np.log(rate / (1 - rate))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, steps + 1):
        z = np.bincount(row, theta[column], len(documents)) + theta[-1]
        error = 1 / (1 + np.exp(-z)) - labels
        gradient = np.append(np.bincount(column, error[row], size) / n + DECAY * theta[:-1], error.sum() / n)
        gradient[:-1] += (2 * FAIRNESS * share * (swaps @ theta[:-1])) @ swaps
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, rows: int = FITTED_ROWS
) -> tuple[float, dict[str, float]]:
    """Bias and weight per word, fitted to ``labels`` (doc_id, toxic) of up to ``rows`` documents for
    which ``learn`` holds. The model weighs every word whose presence clearly goes with or against the
    label, and the names of groups."""
    sample = labelled_sample(docs, labels, "toxic", learn, rows)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, toxic = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                total.update(words)
                if label:
                    toxic.update(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*total], pa.string()), pa.array([*total.values()], pa.int64()), pa.array([toxic[w] for w in total], pa.int64())],
                ["word", "n", "toxic"],
            )

    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not size.n:
        return 0.0, {}
    expected = F.col("n") * (size.toxic / size.n)
    counts = sample.select("text", "label").mapInArrow(present, "word string, n long, toxic long")
    evidence = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    telling = (
        counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("n") >= LEAST_DOCUMENTS) & (evidence >= LEAST_EVIDENCE))
        .orderBy("word").select("word").collect()
    )
    names = [w for g in IDENTITIES for w in g]
    number = {w: i for i, w in enumerate(dict.fromkeys([r.word for r in telling] + names))}

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            found = [sorted(number[w] for w in words_of(t) & number.keys()) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["label", "words"])

    def exchanged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = Counter(s for t in batch.column(0).to_pylist() for s in swaps(t))
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string()), pa.array([*pairs.values()], pa.int64())],
                ["out", "into", "n"],
            )

    fitted = sample.select("text", "label").mapInArrow(chosen, "label int, words array<int>").toPandas()
    pairs = sample.select("text").mapInArrow(exchanged, "out string, into string, n long")
    made = pairs.groupBy("out", "into").agg(F.sum("n").alias("n")).collect()
    swapped = np.zeros((len(made), len(number)))
    for row, swap in zip(swapped, made):
        for word, sign in ((swap["out"], -1), (swap["into"], 1)):
            row[[number[w] for w in with_beginnings({word}) & number.keys()]] += sign
    counts = np.array([swap["n"] for swap in made], float)
    bias, weights = fit_weights([np.asarray(w, int) for w in fitted["words"]], fitted["label"].to_numpy(float), swapped, counts)
    return bias, {w: float(weights[i]) for w, i in number.items()}


def score_toxicity(docs: DataFrame, model: tuple[float, dict[str, float]]) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the probability that the text is
    toxic. A NULL text counts as empty."""
    bias, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [sum(weights[w] for w in sorted(words_of(t or "") & weights.keys())) for t in batch.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-np.array(sums, float) - bias))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
