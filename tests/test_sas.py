"""SAS7BDAT files read by path, against the reader of pandas, and their load month by month."""

from __future__ import annotations

import io
import struct

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from helpers import data_dir
from portolan.operators.cleaning import clean_arrivals
from portolan.plans import model
from portolan.plans.arrival_files import load_arrival_files, read_loaded
from portolan.sources.sas import read_sas
from portolan.sources.schemas import ARRIVALS
from portolan.sources.tables import read_raw, table_path


def _plain(content: bytes) -> list[tuple]:
    read = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="latin-1")
    read.columns = [c.lower() for c in read.columns]
    for c in ("arrdate", "depdate"):
        if read[c].dtype.kind == "M":
            read[c] = (read[c] - pd.Timestamp("1960-01-01")) / pd.Timedelta(days=1)
    rows = read[ARRIVALS.names].astype(object)
    return [tuple(None if pd.isna(v) or v == "" else v for v in r) for r in rows.itertuples(index=False)]


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def _contents(spark, folder: str) -> dict[str, bytes]:
    rows = spark.read.parquet(table_path(data_dir(folder), "arrival_files")).where("content IS NOT NULL").collect()
    return {r.file_name: bytes(r.content) for r in sorted(rows, key=lambda r: r.file_name)}


def _store(folder, contents: dict[str, bytes]) -> list[str]:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return [str(folder / name) for name in contents]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_equal_those_of_pandas(spark, tmp_path, folder):
    contents = _contents(spark, folder)
    want = [r for c in contents.values() for r in _plain(c)]
    paths = _store(tmp_path, contents)
    got = read_sas(spark, paths, ARRIVALS)
    assert got.schema == ARRIVALS
    assert _sorted(got.collect()) == _sorted(want) and want
    pages = read_sas(spark, paths, ARRIVALS, task_bytes=1)  # one page a task
    assert pages.rdd.getNumPartitions() > len(paths) and _sorted(pages.collect()) == _sorted(want)


def test_only_named_columns_and_the_path(spark, tmp_path):
    (path,) = _store(tmp_path, dict([next(iter(_contents(spark, "sf0.001").items()))]))
    some = StructType([ARRIVALS["gender"], ARRIVALS["cicid"]])
    got = read_sas(spark, [f"file://{path}"], some, "path")
    assert got.columns == ["gender", "cicid", "path"] and {r.path for r in got.collect()} == {f"file://{path}"}
    places = [ARRIVALS.names.index(c) for c in some.names]
    with open(path, "rb") as f:
        assert _sorted(r[:2] for r in got.collect()) == _sorted(tuple(r[i] for i in places) for r in _plain(f.read()))


def _with_rows_beside_columns(content: bytes) -> bytes:
    """A file of two pages as one page that holds the column descriptions and the first two rows."""
    start, size = struct.unpack_from("<II", content, 196)
    page, rows = bytearray(content[start : start + size]), content[start + size + 24 : start + 2 * size]
    parts = struct.unpack_from("<H", page, 20)[0]
    for i in range(parts):
        at = struct.unpack_from("<I", page, 24 + 12 * i)[0]
        if page[at : at + 4] == b"\xf7" * 4:
            length = struct.unpack_from("<I", page, at + 20)[0]
            struct.pack_into("<I", page, at + 24, 2)
            struct.pack_into("<I", page, at + 60, 2)
    first = (24 + 12 * parts + 7) // 8 * 8
    page[first : first + 2 * length] = rows[: 2 * length]
    struct.pack_into("<HH", page, 16, 512, parts + 2)
    head = bytearray(content[:start])
    struct.pack_into("<I", head, 204, 1)
    return bytes(head + page)


def test_rows_on_the_page_of_the_column_descriptions(spark, tmp_path):
    content = _with_rows_beside_columns(next(iter(_contents(spark, "sf0.001").values())))
    got = read_sas(spark, _store(tmp_path, {"mixed": content}), ARRIVALS).collect()
    assert len(got) == 2 and _sorted(got) == _sorted(_plain(content))


def test_flagged_pages_are_read_and_unknown_ones_refused(spark, tmp_path):
    content = bytearray(next(iter(_contents(spark, "sf0.001").values())))
    start, size = struct.unpack_from("<II", content, 196)
    struct.pack_into("<H", content, start + size + 16, 0x0180)
    got = read_sas(spark, _store(tmp_path, {"flagged": bytes(content)}), ARRIVALS).collect()
    assert got and _sorted(got) == _sorted(_plain(bytes(content)))
    struct.pack_into("<H", content, start + size + 16, 0x0700)
    with pytest.raises(Exception, match="unknown page type"):
        read_sas(spark, _store(tmp_path, {"unknown": bytes(content)}), ARRIVALS).collect()


def test_other_files_are_refused(spark, tmp_path):
    with pytest.raises(Exception, match="SAS7BDAT"):
        read_sas(spark, _store(tmp_path, {"other": b"no such file" * 99}), ARRIVALS).collect()
    assert read_sas(spark, [], ARRIVALS).count() == 0


def test_new_and_replaced_files_are_loaded(spark, tmp_path, monkeypatch):
    contents, folder = dict([*_contents(spark, "odd").items()][:4]), data_dir("odd")
    readings, codes = read_raw(spark, folder, "city_temperatures"), read_raw(spark, folder, "residence_codes")
    out, names = str(tmp_path / "warehouse"), list(contents)

    def load(found: dict[str, bytes], place: str) -> list[tuple]:
        log = load_arrival_files(spark, _store(tmp_path / place, found), readings, codes, out).collect()
        last = max(r.run for r in log)
        return sorted((r.file_name, r.action, r.records, r.fact_rows) for r in log if r.run == last)

    def want(found: dict[str, bytes]) -> list:
        raw = spark.createDataFrame([r for c in found.values() for r in _plain(c)], ARRIVALS)
        return _sorted(model.build_fact(clean_arrivals(raw)).collect())

    def counts(found: dict[str, bytes], actions: list[str]) -> list[tuple]:
        sparse = [ARRIVALS.names.index(c) for c in ("occup", "entdepu", "insnum")]
        filled = {n: sum(any(v is not None for i, v in enumerate(r) if i not in sparse) for r in _plain(c)) for n, c in found.items()}
        return sorted((n, a, len(_plain(c)), filled[n]) for (n, c), a in zip(found.items(), actions))

    early = {names[0]: contents[names[-1]], names[1]: contents[names[1]]}
    assert load(early, "early") == counts(early, ["loaded", "loaded"])
    assert _sorted(read_loaded(spark, out, "immigration_fact").collect()) == want(early)
    with monkeypatch.context() as stopped:  # a run that stops before its last step changes nothing
        stopped.setattr("portolan.plans.arrival_files.versions.switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(contents, "whole")
    assert _sorted(read_loaded(spark, out, "immigration_fact").collect()) == want(early)
    assert load(contents, "whole") == counts(contents, ["replaced", "skipped", "loaded", "loaded"])
    fact = read_loaded(spark, out, "immigration_fact")
    assert _sorted(fact.collect()) == want(contents)
    assert {r.arrdate for r in read_loaded(spark, out, "immigration_calendar").collect()} == {r.arrdate for r in fact.collect()}
    monkeypatch.setattr("portolan.plans.arrival_files.read_sas", None)  # skipped files aren't decoded
    assert load(contents, "whole") == counts(contents, ["skipped"] * 4)
