"""Secrets in text: known shapes, and strings too random to be words.

Known shapes are assignments to a name such as ``token``, access keys that start with AKIA, and long
hexadecimal runs. Beside them, a window slides over every long unbroken string. Its Shannon entropy
follows from character counts that change by one in and one out per step. Windows above their
character class's threshold form a span, unless the string looks like words or the allow-list covers it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Bits per character that a window must exceed, by the narrowest class that holds the whole string:
#: what 99 of 100 windows of random characters reach, with the smallest alphabet in use for the last
#: class (base32). Numbers alone are never secrets here.
CLASSES = (
    (re.compile(r"[0-9]+"), float("inf")),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    (re.compile(r"[A-Z]?[a-z]+|[A-Z]+"), 3.2),
    (re.compile(r"[A-Za-z]+"), 3.55),
    (re.compile(r".+"), 3.3),
)
#: Strings that look random but are public: UUIDs and sub-resource integrity hashes.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"sha(256|384|512)-.*",
)
#: Words and short numbers joined by dashes, underscores or slashes. Only one way to match, so the time
#: grows with the length alone.
JOINED = re.compile(r"[-_/=+]*+(?:(?:[A-Za-z]++[0-9]{0,4}+|[0-9]{1,4}+)(?:[-_/=+]++|\Z))*+")
#: Words as programs join them: getUser2HTMLPage is get, User, HTML and Page.
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How common each pair of letters is in words of seven European languages: a row for each first
#: letter, a digit for each second one. 5 is what chance gives, and each step doubles it.
PAIRS = (
    "56773465646879463878654355 72206112620621610542601030 70426108705511820536500010 72138223731322720442512121 "
    "65766564635779463987554644 51125520600411620433400010 63227044602425520653602010 70017003600423600424502010 "
    "75767662255768754677362435 50024000402001410010400001 62116014502312620344503010 73358333812632730146631142 "
    "86127110701353660243511010 73677584734335731268542044 45664453425678562876654232 70327224601621650745501020 "
    "20000000100000000000600000 84568353814465742566643043 73727336714433662368633042 82428225812432730756622143 "
    "65546441624667350766233333 60007000600101500210200000 60015001500102400220200000 31303000400010240004000100 "
    "51103010300233440232300000 50005001500000400001301003"
).split()
USUAL = {chr(97 + i) + chr(97 + j): int(n) - 5 for i, row in enumerate(PAIRS) for j, n in enumerate(row)}

SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_stretches(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged (start, end) of the windows of ``text`` whose entropy in bits per character exceeds
    ``threshold``."""
    weight = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weight[n + 1] - weight[n] if n < window else 0.0
        if i + 1 < window:
            continue
        if log2(window) - total / window > threshold:
            start = i + 1 - window
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
        old = text[i + 1 - window]
        n = counts[old]
        counts[old] = n - 1
        total += weight[n - 1] - weight[n]
    return spans


def _likeness(run: str) -> int:
    """How much likelier the letter pairs of a lower-case run are in words, or in the alphabet's own order,
    than by chance; in doublings."""
    return sum(max(USUAL[a + b], 1) if ord(b) == ord(a) + 1 else USUAL[a + b] for a, b in zip(run, run[1:]))


def looks_like_words(text: str) -> bool:
    """Whether ``text`` is words and numbers, joined or not: its pairs of letters are likelier in words
    than by chance. With digits among the letters, as in names of programs, the words between digits, signs
    and changes of letter case must also make up most of it."""
    if JOINED.fullmatch(text):
        runs = re.findall(r"[a-z]+", text.lower())
        if not runs or sum(USUAL[a + b] for run in runs for a, b in zip(run, run[1:])) > 0:
            return True
    words = [w.lower() for w in WORDS.findall(text) if len(w) > 2]
    if sum(map(len, words)) < 0.6 * sum(c.isalnum() for c in text):
        return False
    return sum(map(_likeness, words)) > 0.3 * sum(len(w) - 1 for w in words)


def without_allowed(text: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """(start, end) of what is left of a string without its allowed parts: those that are the whole string or
    lie between slashes or equals signs."""
    left, start = [], 0
    for m in allowed.finditer(text):
        if text[m.start() - 1 : m.start()] in ("", "/", "=") and text[m.end() : m.end() + 1] in ("", "/", "="):
            left.append((start, m.start() - 1))
            start = m.end() + 1
    return [(a, b) for a, b in [*left, (start, len(text))] if b - a >= WINDOW]


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret of ``text`` in code points, by start and then kind. A random
    stretch inside a known shape is not listed again."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        for start, end in without_allowed(m[0], allowed):
            part = m[0][start:end]
            if looks_like_words(part):
                continue
            threshold = next(limit for shape, limit in CLASSES if shape.fullmatch(part))
            for a, b in random_stretches(part, threshold):
                a, b = a + m.start() + start, b + m.start() + start
                if not any(x <= a and b <= y for _, x, y in known):
                    found.append(("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text). A NULL text counts as empty.
    ``allowed`` holds patterns of strings, or of parts between slashes, that are no secrets however random
    they look, beside words; known shapes are always reported."""
    pattern = "|".join(f"(?:{a})" for a in allowed) or r"(?!)"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permitted = re.compile(pattern)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s)) for s in find_spans(text.as_py() or "", permitted)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id long, spans {SPANS}")


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
