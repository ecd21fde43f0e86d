"""Near duplicates against a comparison of all pairs."""

import re

import pytest

from skyledger.llm import jobs, near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(docs):
    """The component of each document by comparing every two that share a shingle."""
    sets, holders, root = {i: shingle_set(t) for i, t in docs}, {}, {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        near = {}
        for s in sets[i]:
            for j in holders.setdefault(s, []):
                near[j] = near.get(j, 0) + 1
            holders[s].append(i)
        for j, both in near.items():
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_near_copies(spark, data_root, name):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.near_copies(spark, f"{data_root}/{name}").collect()}
    assert got == all_pairs(docs)


def test_chains_and_hubs(spark):
    """Copies that drift apart step by step are one component, though its ends share little."""
    words = [f"w{i}" for i in range(400)]
    drift = [(100 - k, " ".join(words[20 * k : 20 * k + 200])) for k in range(10)]
    hub = [(200 + k, " ".join(words[:50] + [f"x{k}"] + words[51:150])) for k in range(30)]
    docs = drift + hub + [(1, None), (2, ""), (3, "a B"), (4, "A b"), (5, "a b c"), (6, " \n")]
    got = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == all_pairs(docs)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b c", 1), (7, "a b c", 1), (7, "a b c", 1), (None, None, 1)], "doc_id long, text string, root int")
    got = sorted((tuple(r) for r in near_dedup.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)], key=str)
    assert near_dedup.near_duplicates(rows.where("false")).count() == 0
