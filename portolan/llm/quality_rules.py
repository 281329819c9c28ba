"""Quality rules: fixed limits on document statistics, then boosted trees over the same statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.boosted_trees import Trees, fit_trees
from portolan.llm.labelled import FITTED_ROWS, labelled_sample

#: Words of a window that counts as repeated when it occurs twice.
WINDOW = 8
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(65, 91))
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
    "n_upper", "n_marks",
)
#: A rejected document has fewer words, or a larger share of repeated ones.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Probability of good quality from which the trees keep a document.
KEPT_FROM = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of ``WINDOW`` words that occurs at least twice, first occurrence
    included."""
    if len(words) <= WINDOW:
        return 0
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    if len(number) == len(words):
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)
    mixed = np.zeros(len(windows), np.uint64)
    for k in range(WINDOW):
        mixed = (mixed + codes[k : k + len(windows)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    likely = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    if not len(likely):
        return 0
    _, which, times = np.unique(windows[likely], axis=0, return_inverse=True, return_counts=True)
    starts = likely[times[which.ravel()] > 1]
    steps = np.zeros(len(words) + 1, np.int64)
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def statistics(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of a text. Words are runs without ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        len(raw) - len(raw.translate(None, UPPER)),
        sum(map(text.count, "!?.,;:")),
    )


def add_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name``: a struct of the ``COUNTS`` of its text (NULL: no words)."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [statistics(t.as_py() or "") for t in texts]
        columns = zip(*rows) if rows else [[] for _ in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    kind = ", ".join(f"{c}: bigint" for c in COUNTS)
    count = F.arrow_udf(run, f"struct<{kind}>").asNondeterministic()
    return docs.withColumn(name, count(F.col("text").cast("string")))


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of tree features from rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeats, lines, distinct, upper, marks = counts.T.astype(float)
    w, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack(
        [symbols / c, dup_lines / np.maximum(lines, 1), repeats / w, upper / c, marks / c, chars / w, distinct / w, np.log1p(words)]
    )


#: More symbols, repeated lines or repeated words never raise the score.
FALLING = {0: -1, 1: -1, 2: -1}


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> Trees:
    """Trees that tell good documents (``labels.quality`` 1) from bad ones, fitted on the statistics of
    up to ``rows`` labelled documents."""
    sample = add_statistics(labelled_sample(docs, labels, "quality", rows=rows), "counts").select("label", "counts.*").toPandas()
    return fit_trees(features(sample[list(COUNTS)].to_numpy()), sample["label"].to_numpy(), FALLING)


def base_failed(counts: str) -> Column:
    """Whether a document has too few words or too many repeated ones."""
    n, repeats = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n)


def tree_score(counts: str, trees: Trees) -> Column:
    """The trees' probability of good quality for a column of ``COUNTS``."""

    def run(counts: pa.Array) -> pa.Array:
        return pa.array(trees.score(features(np.column_stack([c.to_numpy(zero_copy_only=False) for c in counts.flatten()]))))

    return F.arrow_udf(run, "double").asNondeterministic()(F.col(counts))


def judge(docs: DataFrame, trees: Trees, counts: str = "quality_counts", kept: str = "quality_kept") -> DataFrame:
    """``docs`` with the statistics of each text and whether the rules keep it. Both column names must
    be free in ``docs``."""
    scored = add_statistics(docs, counts).withColumn(kept, tree_score(counts, trees))
    return scored.withColumn(kept, ~base_failed(counts) & (F.col(kept) >= KEPT_FROM))


def keep_good(docs: DataFrame, trees: Trees) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    free = "quality_" + "_".join(sorted(docs.columns))
    return judge(docs, trees, free, free + "_kept").where(F.col(free + "_kept")).select(*docs.columns)
