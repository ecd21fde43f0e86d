"""Removed passages against a search of every string in all earlier documents."""

import hashlib

import numpy as np
import pytest

from skyledger.llm import columns, jobs, repeated_spans


def search(docs, length=50):
    """doc_id -> (bytes, bytes removed, runs, hash of the rest), by looking up every string."""
    first, out = {}, {}
    for i, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            s = data[p : p + length]
            first[s] = min(first.get(s, i), i)
    for i, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        runs = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repeated_passages(spark, data_root, name):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.repeated_passages(spark, f"{data_root}/{name}").collect()}
    assert got == search(docs)


def test_overlaps_and_periods(spark):
    texts = ["ab" * 60, "x" + "ab" * 40 + "y", "é" * 80, "-" + "é" * 30, "q" * 49, "q" * 49, "q" * 50, "q" * 51, None, "", "z" * 120]
    docs = [(len(texts) - i, t) for i, t in enumerate(texts)]
    got = repeated_spans.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == search(docs)


def test_longest_previous_factors():
    texts, ids = [b"abracadabra", b"cadabrac", b"abra", b"", b"dabracad", b"abracadabra"], np.array([5, 3, 3, 1, 9, 5])
    which, start, factor = repeated_spans.previous_factors(texts, ids, 4)
    got = {(int(t), int(s)): int(f) for t, s, f in zip(which, start, factor)}
    earlier = {i: [t for t, k in zip(texts, ids) if k < ids[i]] for i in range(len(texts))}
    assert got == {(i, p): 4 * any(t[p : p + 4] in e for e in earlier[i]) for i, t in enumerate(texts) for p in range(len(t) - 3)}


def test_anchors_in_many_different_stretches(spark):
    """A phrase in every text, with the same words around it in some: strings are grouped by Spark beyond the limit."""
    phrase = "the common phrase that all of these texts share"
    docs = [(i, f"{'abc'[i % 3] * (i % 5)} {i % 7} {phrase} {i % 4} {'xyz'[i % 2] * (i % 6)} end {i}") for i in range(60)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    for limit in (2, 1000):
        got = repeated_spans.remove_repeats(rows, sorted_together=limit).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got} == search(docs)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "k" * 60, 1), (7, "k" * 60, 1), (7, "k" * 60, 1), (8, "k" * 60, 1), (8, "other", 1)], "doc_id long, text string, row int")
    got = sorted(((r["doc_id"], r["n_removed"]) for r in repeated_spans.remove_repeats(rows).collect()), key=str)
    assert got == [(7, 0), (7, 0), (8, 0), (8, 60), (None, 0)]
    assert repeated_spans.remove_repeats(rows.where("false")).count() == 0


def test_tables_are_released_once_nobody_reads_them(spark, tmp_path, monkeypatch):
    """Only the removed runs are still needed for the result."""
    monkeypatch.setattr(columns, "shared_folder", lambda _: str(tmp_path))
    docs = [(i, f"{i % 5} these words stand in every one of the texts, so they are removed from most {i % 7}") for i in range(40)]
    result = repeated_spans.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))
    held = {folder.name.rsplit("-", 1)[0] for folder in tmp_path.iterdir() if spark.read.parquet(str(folder)).count()}
    assert held == {"repeats-removed"}
    assert sum(r["n_removed"] > 0 for r in result.collect()) == 39
