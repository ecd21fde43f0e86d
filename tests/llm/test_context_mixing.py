"""Document scores: the base against plain Python, the model by its accuracy on held-out text."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from skyledger.llm import context_mixing, jobs


def base_scores(docs):
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in docs}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in split}
    counts = Counter(w for i, words in split.items() if not held_out[i] for w in words)
    n, v = sum(counts.values()), len(counts)
    return {i: (held_out[i], len(w), sum(counts[x] > 0 for x in w), n, sum(log10((counts[x] + 1) / (n + v + 1)) for x in w)) for i, w in split.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_document_scores(spark, data_root, name):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").select("doc_id", "text").collect()]
    got, expected = {r["doc_id"]: r for r in jobs.document_scores(spark, f"{data_root}/{name}").collect()}, base_scores(docs)
    assert got.keys() == expected.keys()
    for i, r in got.items():
        assert tuple(r)[1:5] == expected[i][:4] and abs(r["base_score"] - expected[i][4]) < 1e-6 * max(1, -expected[i][4])


def test_held_out_accuracy(spark, data_root):
    """Held-out texts get a higher probability than from word frequencies, though new words are spelled in full."""
    rows = [r for r in jobs.document_scores(spark, f"{data_root}/sf0.1").select("held_out", "score", "base_score").collect() if r["held_out"]]
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_probabilities_add_up():
    """After any ending, the codes' probabilities sum to one; so do those of the next byte."""
    leaves = np.random.default_rng(0).poisson(0.01, (context_mixing.ENDINGS, 1 << context_mixing.CODE_BITS)).astype(float)
    assert np.allclose((10 ** context_mixing.code_scores(leaves).astype(float)).sum(1), 1, atol=1e-4)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b", 1), (7, None, 1), (7, None, 1), (8, "", 1), (9, "long " * 50_000, 1)], "doc_id long, text string, score int")
    got = context_mixing.score(rows).collect()
    assert len(got) == 5 and all(r["score"] < 0 for r in got)
    assert context_mixing.score(rows.where("false")).count() == 0


def test_counts_matter_without_a_code(spark, monkeypatch):
    """With codes for no word at all, words still count by how often the corpus holds them."""
    monkeypatch.setattr(context_mixing, "CODE_COUNT", 1 << 40)
    rows = [(i, " ".join(["abcde"] * (i % 3) + ["edcba"]) + f" w{i}") for i in range(300)] + [(i, w) for i, w in enumerate(["edcba", "abcde", "w5", "never"], 1000)]
    got = {r["doc_id"]: r["score"] for r in context_mixing.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1000] > got[1002] > got[1003] and got[1001] > got[1002]


def test_repeats():
    words = np.random.default_rng(0).integers(0, 9, 500)
    again, distinct, counts = context_mixing.repeats(words)
    assert np.allclose(again, [(words[:i] == w).sum() / max(i, 1) for i, w in enumerate(words)])
    assert dict(zip(distinct.tolist(), counts.tolist())) == Counter(words.tolist())


def test_weights_are_fitted_on_every_word(spark):
    """No change of the mixing weights would predict all the words without a code better, also if they are many."""
    rng = np.random.default_rng(0)
    syllables = ["ba", "ko", "ri", "tu", "sche", "lan", "mo", "vi"]  # words made up for this test
    words = sorted({"".join(rng.choice(syllables, n)) for n in rng.integers(3, 7, 25_000)})
    docs = spark.createDataFrame([(i, " ".join(words[i::300])) for i in range(300)], "doc_id long, text string")
    model, rare = context_mixing.train(context_mixing.count_words(docs))
    assert rare.count() > 10_000
    ones, total = context_mixing.count_spellings(rare)
    slope, seen = np.zeros(context_mixing.SPELLINGS), 0
    for part in np.array_split(np.array([bytes(r["word"]) for r in rare.select("word").collect()], object), 20):
        _, slots, bits = context_mixing.spell(part.tolist())
        logits = context_mixing.logit(ones[slots] - bits, total[slots] - 1)
        weights = model.mixer.weights[context_mixing.Mixer.gate(total[slots[-1]] - 1)].T
        slope += ((bits - 1 / (1 + np.exp(-(weights * logits).sum(0)))) * logits).sum(1)
        seen += len(bits)
    assert np.abs(slope / seen).max() < 5e-4
