"""Surrogates, source mixing, nearest neighbours and the pipeline. Personal data here is made up."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from portolan.llm import mixing, neighbours, surrogates


def test_private_values_get_consistent_stand_ins_of_the_same_form(make_docs):
    # made-up people, numbers and addresses
    rows = [
        (1, "Call +1 (017) 555-7713 or write to ann.34@mail7.example.com, Mrs Anna Smith."),
        (2, "Frau Smith, MRS ANNA SMITH: ANN.34@mail7.example.com; host 10.20.30.40, card 4111 1111 1111 1111"),
        (3, "card 4111111111111111 and bad card 4111111111111112"), (4, None), (5, ""), (6, "Nothing private. 1234"),
        (7, "г-жа Иванова и г-н Петров"), (None, "10.20.30.40"), (None, "10.20.30.40"),
    ]
    docs = make_docs(rows)
    out = surrogates.replace_private(docs, "secret")
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert (got[4], got[5], got[6]) == (None, "", "Nothing private. 1234")
    found = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3}-\d{4}) or write to (\S+@\S+\.com), Mrs ([A-Z][a-z]+a) ([A-Z][a-z]+)\.", got[1])
    assert found and found[1] + found[2] != "017555-7713"
    other = re.fullmatch(r"Frau (\w+), MRS ANNA SMITH: (\S+); host (\S+), card (.+)", got[2])
    assert other and other[1] == found[5] and other[2] == found[3]
    assert got[None] == other[3] != "10.20.30.40"
    cards = re.fullmatch(r"card (\d{16}) and bad card (\d{16})", got[3])
    assert cards[1] == other[4].replace(" ", "") and [_luhn(c) for c in cards.groups()] == [True, False]
    assert re.fullmatch(r"г-жа [А-Я][а-я]+ и г-н [А-Я][а-я]+", got[7]) and "Иванова" not in got[7]
    assert surrogates.replace_private(make_docs([]), "secret").count() == 0


def test_later_mentions_of_a_name_get_the_same_stand_in(make_docs):
    # made-up people
    rows = [
        (1, "Mrs Anna Smith called. Later Smith left; Anna's car and Mrs Smith's dog stayed. Smithson too."),
        (2, "Dr Anna Smith-Jones met Smith-Jones."), (3, "Smith without a title"), (4, "Herr Dr. Müller kam. Müller ging. Dr. Weiß"),
        (5, "Mr DUPONT, then Dupont and DUPONT"),
    ]
    got = {r.doc_id: r.text for r in surrogates.replace_private(make_docs(rows), "secret").collect()}
    one = re.fullmatch(r"Mrs (\w+a) (\w+) called\. Later \2 left; \1's car and Mrs \2's dog stayed\. Smithson too\.", got[1])
    assert one and "Anna" not in one.groups() and "Smith" not in one.groups()
    two = re.fullmatch(r"Dr (\w+) (\w+) met \2\.", got[2])
    assert two and two[1] == one[1] and got[3] == rows[2][1]
    four = re.fullmatch(r"Herr Dr\. (\w+) kam\. \1 ging\. Dr\. (\w+)", got[4])
    assert four and not {"Müller", "Weiß"} & set(four.groups())
    five = re.fullmatch(r"Mr (\w+), then (\w+) and (\w+)", got[5])
    assert five and five[1] == five[3] == five[2].upper() != "DUPONT"


def test_phone_numbers_in_the_forms_of_each_language(make_docs):
    # made-up numbers
    numbers = [
        "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78",
        "612 345 678", "612 34 56 78", "91 123 45 67", "+34 612 345 678", "+34 612345678", "030 123456", "030/123456", "(030) 123456",
        "0171 123 45 67", "030 1234-56", "+49 30 123456", "+49 (0)30 123456", "+49 171 1234567", "07700 900123", "+1 (017) 555-7713",
    ]
    plain = ["01.02.2024 10:30", "2024-05-06", "612.345.678 km", "12 345 678", "1914-1918", "3.14159265"]
    docs = make_docs([*((i, f"Tel. {n}, bitte") for i, n in enumerate(numbers)), *((100 + i, n) for i, n in enumerate(plain))])
    got = {r.doc_id: r.text for r in surrogates.replace_private(docs, "secret").collect()}
    for i, n in enumerate(numbers):
        new = got[i].removeprefix("Tel. ").removesuffix(", bitte")
        kept = re.match(r"(?:\+|00)\d+(?=[ (])|\D*\d", n)[0]
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", n) and new.startswith(kept), (n, new)
        assert sum(a != b for a, b in zip(new, n)) >= 4, (n, new)
    assert [got[100 + i] for i in range(len(plain))] == plain


def test_text_that_is_not_private_stays(make_docs):
    # made-up people and sentences
    same = [
        "In 2016 2017 2018 and 612 345 678 people", "Herr Präsident, der Präsident der Kommission kam.", "Mr President, Mr Speaker, Frau Präsidentin!",
        "1990 2000 2010", "pages 120 1300 1400", "12 345 6789 items",
    ]
    docs = make_docs([*enumerate(same), (100, "Mrs May spoke on 3 May. In May it rained; May 2016 was dry. Later May left."), (101, "Call 617-555-0100 or phone: 617 555 0100")])
    got = {r.doc_id: r.text for r in surrogates.replace_private(docs, "secret").collect()}
    assert [got[i] for i in range(len(same))] == same
    may = re.fullmatch(r"Mrs (\w+) spoke on 3 May\. In May it rained; May 2016 was dry\. Later \1 left\.", got[100])
    assert may and may[1] != "May"
    call = re.fullmatch(r"Call (6\d\d-\d{3}-\d{4}) or phone: (6\d\d \d{3} \d{4})", got[101])
    assert call and call[1] != "617-555-0100" and call[1].replace("-", " ") == call[2]


def test_columns_with_dots_and_keys(make_docs, spark):
    docs = make_docs([(1, "Mrs Smith"), (2, None), (2, None), (3, "no one")]).withColumn("a.b", F.lit("x")).withColumn("known", F.lit(1))  # made-up name
    out = surrogates.replace_private(docs, "secret")
    assert out.columns == docs.columns and out.count() == 4 and {r["a.b"] for r in out.collect()} == {"x"}
    from portolan.llm.jobs import surrogate_key

    assert surrogate_key(spark) != surrogate_key(spark)


def _luhn(card: str) -> bool:
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    return sum(d // 10 + d % 10 for d in digits) % 10 == 0


def test_taken_stand_ins_are_replaced(spark):
    values = spark.createDataFrame([("k", str(i)) for i in range(40)], "kind string, value string")

    def narrow(kind, value, attempt, key):  # only a hundred stand-ins, forty of them real values
        return (F.pmod(F.xxhash64(value, attempt), F.lit(100))).cast("string")

    moved = {r.value: r.attempt for r in surrogates.settle(values, "secret", narrow).collect()}
    tried = values.withColumn("attempt", F.coalesce(*[F.when(F.col("value") == v, a) for v, a in moved.items()], F.lit(0)))
    final = [r[0] for r in tried.select(narrow(None, F.col("value"), F.col("attempt"), None)).collect()]
    assert moved and len(set(final)) == 40 and not set(final) & {str(i) for i in range(40)}


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("a", "de", "s3", 1000), ("b", "en", "s4", 50), (None, "en", "s5", 1000)],
        "domain string, lang string, source string, tokens long",
    )
    plan = mixing.plan_budgets(leaves, {"domain": {"a": 2, "b": 1}}, F.lit(800), 1.0)
    got = {r.source: round(r.budget, 6) for r in plan.collect()}
    # b can use only 50 of its 200: the other 150 go to its siblings by weight; s1 leaves its rest to s2
    assert got == {"s1": 10, "s2": 240, "s3": 250, "s4": 50, "s5": 250}


def test_mix_fills_budgets_with_whole_epochs_and_a_prefix(make_docs):
    rows = [(i, "w " * 10, "en", "big") for i in range(300)] + [(1000 + i, "w " * 10, "en", "small") for i in range(40)]
    docs = make_docs([*rows, (5000, None, None, None)])
    mixed = mixing.mix(docs, F.lit("all"), {"source": {"small": 1, "big": 3}}, budget=0.8, epochs=3.0, seed=1)
    assert mixed.columns == docs.columns
    counts = {r.source: (r.n, r.d) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert counts["small"] == (68, 40) and counts["big"] == (204, 204)
    again = mixing.mix(docs, F.lit("all"), {"source": {"small": 1, "big": 3}}, budget=0.8, epochs=3.0, seed=1)
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in mixed.collect())
    assert mixing.mix(make_docs([]), F.lit("all"), {}).count() == 0


def test_sources_of_one_document_fill_their_budgets_on_average(make_docs):
    docs = make_docs([(i, "w " * (5 + i % 40), "en", f"site{i}") for i in range(600)])
    total = sum(5 + i % 40 for i in range(600))
    for budget in (0.5, 0.9):
        mixed = mixing.mix(docs, F.lit("all"), {}, budget=budget, epochs=1.0, seed=3).collect()
        assert len({r.doc_id for r in mixed}) == len(mixed)
        assert abs(sum(len(r.text.split()) for r in mixed) / total - budget) < 0.06


def test_neighbours_against_all_products(spark):
    draw = np.random.default_rng(1)
    x = (draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    x[100:160] = 4 * x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None]), (2080, [3.0, 4.0]), (2081, [1.0, 0.5]), (None, x[3].tolist()), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, shard_rows=600).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.pop(2080) == [(2081, 5.0)]
    products = x.astype(float) @ x.astype(float).T
    found = 0
    for q in range(0, 1500, 20):
        order = [i for i in np.lexsort((np.arange(1500), -products[q])) if i != q][:20]
        found += len(set(order) & {i for i, _ in got[q]})
        assert len(got[q]) == 20 and all(abs(s - products[q, i]) < 1e-9 for i, s in got[q])
    assert got.keys() == set(range(0, 1500, 20)) and found >= 0.95 * 20 * 75
    assert [i for i, _ in got[100]][:3] == [101, 102, 103]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_pipeline_runs_over_the_small_tables(spark):
    from helpers import data_dir

    for folder in ("sf0.001", "odd"):
        rows = corpus_pipeline.run(spark, data_dir(folder))
        assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        found = rows.agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"), F.sum(F.size("ids")).alias("stored")).first()
        assert found.n > 100 and found.tokens == found.stored
