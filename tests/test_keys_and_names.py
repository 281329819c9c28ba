"""Smallest keys, matched names, growing profiles and missing sets against plain computations on made-up rows."""

from __future__ import annotations

import itertools
import random

import pytest

from portolan.operators.key_search import minimal_keys
from portolan.operators.names import match_forms, name_form
from portolan.operators.profiling import missing_together
from portolan.operators.running_profile import add_batch, read_profiles
from portolan.plans.climate import matched_country_temperatures


def keys_by_trial(rows, columns):
    found = []
    for size in range(1, len(columns) + 1):
        for key in itertools.combinations(range(len(columns)), size):
            if len({tuple(r[i] for i in key) for r in rows}) == len(rows) and not any(set(k) <= set(key) for k in found):
                found.append(key)
    return {tuple(columns[i] for i in key) for key in found}


@pytest.mark.parametrize("seed", range(4))
def test_minimal_keys_equal_a_trial_of_all_sets(spark, seed):
    draw, columns = random.Random(seed), ["e", "d", "c", "b", "a"]
    rows = list({tuple(draw.choice([None, "", "x", "y"]) for _ in columns) for _ in range(12 + 8 * seed)})
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert set(minimal_keys(df)) == keys_by_trial(rows, columns)


def test_keys_of_repeated_single_and_no_rows(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x")], "a double, b string")
    assert minimal_keys(df) == [("a",), ("b",)]
    assert minimal_keys(df.unionAll(df)) == []
    assert minimal_keys(df.where("b = 'x'")) == minimal_keys(df.limit(0)) == [("a",), ("b",)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def matched_by_trial(left, right):
    pairs = {(f, f, 0) for f in left & right}
    rest = sorted((edits(a, b), a, b) for a in left - right for b in right - left if edits(a, b) * 5 <= max(len(a), len(b)))
    used = set()
    for distance, a, b in rest:
        if not {("l", a), ("r", b)} & used:
            used |= {("l", a), ("r", b)}
            pairs.add((a, b, distance))
    return pairs


def test_names_match_as_in_a_full_comparison(spark):
    draw = random.Random(3)
    stems = ["".join(draw.choice("ABC") for _ in range(draw.randint(1, 24))) for _ in range(40)]

    def misspelled(stem):
        letters = list(stem)
        for _ in range(draw.randint(0, 1 + len(stem) // 5)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "A", "Ж"])
        return "".join(letters) or "A"

    left, right = ({misspelled(draw.choice(stems)) for _ in range(120)} for _ in range(2))
    tables = [spark.createDataFrame([(f,) for f in [*side, *list(side)[:5], None]], "form string") for side in (left, right)]
    got = [tuple(r) for r in match_forms(*tables).collect()]
    want = matched_by_trial(left, right)
    assert len(got) == len(want) and set(got) == want and any(d > 1 for *_, d in want)


def test_country_temperatures_by_close_names(spark):
    codes = [(1, "Córdoba "), (1, "Córdoba "), (2, "cordoba"), (3, "Lumbria"), (4, "Lumbrio"), (5, " "), (6, None), (7, "Far")]
    readings = [("CORDOBA", 10.0), ("Cordobá", 20.0), ("Lumbri", 5.0), ("", 1.0), ("Fer", 2.0)]
    got = matched_country_temperatures(spark.createDataFrame(codes, "code int, Name string"), spark.createDataFrame(readings, "Country string, AverageTemperature double"))
    found = {r.code: tuple(r)[2:] for r in got.collect()}
    assert found == {1: ("CORDOBA", 0, 15.0), 2: ("CORDOBA", 0, 15.0), 3: ("LUMBRI", 1, 5.0)} | {c: (None,) * 3 for c in (4, 5, 6, 7)}
    assert spark.createDataFrame([("Ångström й é",)], "n string").select(name_form("n")).first()[0] == "ANGSTROM И E"


def test_profile_grows_by_batches(spark, tmp_path):
    draw, table, seen = random.Random(5), str(tmp_path / "profile"), []
    batches = {"none": [None, float("nan")], "small": [3.0], "large": [draw.gauss(0, 9) for _ in range(30000)], "tied": [4.0] * 20000}
    for name, values in batches.items():
        add_batch(spark.createDataFrame([(v, "x") for v in values], "v double, t string"), table, name)
        seen += [v for v in values if v is not None and v == v]
        (r,) = read_profiles(spark, table).where(f"batch = '{name}'").collect()
        assert r.column == "v" and r.n == len(seen)
        if not seen:
            assert tuple(r)[3:] == (None,) * 5
            continue
        assert (r.min, r.max) == (min(seen), max(seen))
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, upto = sum(v < value for v in seen), sum(v <= value for v in seen)
            assert value in seen and below - 0.01 * r.n <= p * r.n <= upto + 0.01 * r.n
    with pytest.raises(ValueError, match="already holds the batch small"):
        add_batch(spark.createDataFrame([(1.0,)], "v double"), table, "small")
    assert read_profiles(spark, table).count() == len(batches)


def test_missing_sets_of_a_wide_table(spark):
    columns = [f"c{i}" for i in range(70)]
    rows = [tuple(None if i in gone else "NA" for i in range(70)) for gone in ({0, 61, 62, 69}, {0, 69}, set())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = {tuple(r["columns"]): (r.missing_together, r.share) for r in missing_together(df, [2]).collect()}
    assert len(got) == 70 * 69 // 2 and got["c0", "c69"] == (2, pytest.approx(2 / 3)) and got["c61", "c62"] == (1, pytest.approx(1 / 3)) and got["c1", "c2"] == (0, 0)
    assert {tuple(r)[1:] for r in missing_together(df.limit(0), [2]).collect()} == {(0, None)}
