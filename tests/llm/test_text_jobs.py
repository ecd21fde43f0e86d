"""The text jobs on stored documents and on hand-made odd rows, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import exact_dedup, jobs, line_cleaning, mixing, packing, sharding, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for the tests: nulls, empty and long texts, repeated rows, and columns named like the operators' own.
ODD_ROWS = [
    (1, "same text here", "b", "x"),
    (2, "same text here", "a", "x"),
    (2, "same text here", "a", "x"),
    (3, None, None, None),
    (4, "", None, "x"),
    (None, "no id", "a", "x"),
    (5, "one two three " * 30_000, "b", "x"),
    (6, "\x85 　 <|endoftext|> É́ ﬁ", "c", "x"),
]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, source string, kept string").withColumnRenamed("kept", "size")


@pytest.fixture(scope="module")
def no_rows(odd_rows):
    return odd_rows.where("false")


def documents(spark, folder):
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_exact_copies(spark, folder):
    groups = defaultdict(list)
    docs = documents(spark, folder)
    for doc_id, text, _ in docs:
        groups[text].append(doc_id)
    expected = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t, _ in docs)
    assert sorted(map(tuple, jobs.exact_copies(spark, folder).collect())) == expected


def test_exact_copies_of_odd_rows(odd_rows, no_rows):
    rows = exact_dedup.mark_copies(odd_rows).select("row.doc_id", "keep_id", "group_size", "kept", "row.size").collect()
    assert Counter(r["kept"] for r in rows) == {True: 5, False: 3}
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows if r["keep_id"] == 2) == [(1, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True)]
    assert exact_dedup.mark_copies(no_rows).count() == 0


def test_a_hot_text_is_cut_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "task_count", lambda *_: 16)
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', concat('text ', id % 500)) as text")
    marked = exact_dedup.mark_copies(docs).selectExpr("row.*", "keep_id", "group_size", "kept").toPandas()
    groups = marked.groupby("text")
    assert (marked.keep_id == groups.doc_id.transform("max")).all() and (marked.group_size == groups.doc_id.transform("size")).all()
    assert (marked.kept == (marked.doc_id == marked.keep_id)).all()


def line_counts(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_line_quality(spark, folder):
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.line_quality(spark, folder).collect()}
    for doc_id, text, _ in documents(spark, folder):
        assert got[doc_id][:6] == line_counts(text)
        assert not (got[doc_id][5] and got[doc_id][6])


def test_lines_that_fail_are_taken_out(spark):
    body = "\n".join(f"Line{i} says{i} something{i} of its{i} own{i} and ends{i} well." for i in range(8))
    docs = spark.createDataFrame(
        [(1, body), (2, body + "\nAll Rights Reserved."), (3, body[:300] + "\n" + "a$$$ b%%% c### " * 60), (4, None), (5, "")], "doc_id long, text string"
    )
    got = {r["doc_id"]: r for r in line_cleaning.clean_lines(docs).select("row.doc_id", "cleaned", "kept").collect()}
    assert (got[1]["cleaned"], got[2]["cleaned"]) == (body, body)
    assert [got[i]["kept"] for i in range(1, 6)] == [True, True, False, False, False]


def test_long_good_lines_stay(spark):
    """Articles stored as one line, made up for the test: phrases inside words or in passing, other scripts, a last sentence cut off."""
    numbered = lambda sentence: " ".join(sentence.format(i) for i in range(20))
    good = [
        numbered("Catalog in{0} was spread more{0} widely, a design in{0} itself.") + " The catalog in print was spread more thinly.",
        numbered("Visitor{0} had{0} to{0} log{0} in twice.") + " They wanted to read more and had to sign in.",
        numbered("यह{0} वाक्य{0} हिन्दी{0} में{0} है{0}।"),
        numbered("یہ{0} جملہ{0} اردو{0} میں{0} ہے{0}۔"),
        numbered("ข้อความ{0} ภาษาไทย{0} ไม่มี{0} เครื่องหมาย{0}"),
        numbered("Sentence{0} of{0} the{0} text{0}.") + " And the last one is cut",
    ]
    notices = ["Log in", "This website uses cookies to improve your visit. By reading on, you accept our privacy policy.", "Read more. Sign in. " * 12]
    docs = spark.createDataFrame([(i, "\n".join([text, *notices])) for i, text in enumerate(good)], "doc_id long, text string")
    got = line_cleaning.clean_lines(docs, max_lost_percent=90).select("row.doc_id", "cleaned", "kept").orderBy("doc_id").collect()
    assert [r["cleaned"] for r in got] == good and all(r["kept"] for r in got)


def test_document_shards(spark, folder):
    rows, texts = jobs.document_shards(spark, folder).toPandas(), {i: t for i, t, _ in documents(spark, folder)}
    assert sorted(rows.doc_id) == sorted(texts)
    assert all(s == len(texts[i].encode()) + 1 and c == zlib.crc32(texts[i].encode()) for i, s, c in zip(rows.doc_id, rows["size"], rows.text_crc32))
    held = rows.groupby("shard")["size"].sum()
    assert len(held) == 16 and held.max() < 1.02 * held.mean() and held.min() > 0.98 * held.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in rows.groupby("shard").slot)


def test_shards_of_odd_rows(odd_rows, no_rows):
    assert sharding.shard_documents(odd_rows, 3).count() == len(ODD_ROWS) and sharding.shard_documents(no_rows, 3).count() == 0


def test_an_edited_slot_map_moves_few_slots():
    sizes = [100 + i % 7 for i in range(1000)]
    old = sharding.edit_map(sizes, 16)
    new = sharding.edit_map(sizes, 17, old)
    moved = [i for i in range(1000) if old[i] != new[i]]
    held = np.bincount(new, sizes, 17)
    assert len(moved) < 1000 / 17 + 17 and held.max() < 1.05 * held.mean()


def fill_targets(sizes, weights, share, most):
    """Share out by weight, cap, and share the excess again, until no target is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, left, capped = {s: weights[i % len(weights)] for i, s in enumerate(order)}, share * sum(sizes.values()), {}
    while True:
        open_sources = [s for s in order if s not in capped]
        level = left / sum(weight[s] for s in open_sources) if open_sources else 0
        over = [s for s in open_sources if level * weight[s] > most * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in open_sources}
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]


def test_source_mix(spark, folder):
    got, docs = jobs.source_mix(spark, folder).toPandas(), documents(spark, folder)
    words = {i: len(WORD.findall(t)) for i, t, _ in docs}
    sizes, largest = defaultdict(int), defaultdict(int)
    for i, _, s in docs:
        sizes[s] += words[i]
        largest[s] = max(largest[s], words[i])
    targets = fill_targets(sizes, [3, 1, 2], 1.5, 2)
    assert sorted(zip(got.doc_id, got["size"])) == sorted(words.items())
    assert (got.taken <= 2 * got["size"]).all()
    for source, rows in got.groupby(got.source.where(got.source.notna(), None), dropna=False):
        source = source if isinstance(source, str) else None
        assert np.allclose(rows.target, targets[source]) and (rows.source_size == sizes[source]).all()
        assert abs(rows.taken.sum() - targets[source]) <= largest[source] / 2 + 1e-6
    again = jobs.source_mix(spark, folder).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))


def test_mix_over_several_cells(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_ROWS", 5)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 17 as int)) as text", "if(id % 3 = 0, null, concat('s', id % 5)) as source")
    got = mixing.mix(docs).selectExpr("row.source", "size * copies as taken", "target").toPandas()
    assert len(got) == 600
    for _, rows in got.groupby("source", dropna=False):
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 17 / 2


def test_mix_of_odd_rows(odd_rows, no_rows):
    assert mixing.mix(odd_rows).count() == len(ODD_ROWS) and mixing.mix(no_rows).count() == 0


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def check_pieces(pieces, ids, length):
    """All ids of each document lie in its pieces, and the sequences have no gaps."""
    for doc_id, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("start")
        assert b"".join(rows.ids) == ids[doc_id].tobytes() and (rows.doc_tokens == len(ids[doc_id])).all()
    places = sorted(zip(pieces.sequence_id * length + pieces.offset, pieces.length))
    assert [a + n for a, n in places[:-1]] == [a for a, _ in places[1:]] and places[0][0] == 0
    assert (pieces.offset + pieces.length <= length).all() and (pieces.length > 0).all()


def test_packed_sequences(spark, folder, plain_ids):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packing.pack(docs, jobs.tokenizer_path()).toPandas()
    check_pieces(pieces, {i: plain_ids(t) for i, t, _ in documents(spark, folder)}, 4096)


def test_packing_of_odd_rows(odd_rows, no_rows, plain_ids):
    pieces = packing.pack(odd_rows.where("doc_id is not null").dropDuplicates(["doc_id"]), jobs.tokenizer_path(), length=64).toPandas()
    check_pieces(pieces, {r[0]: plain_ids(r[1]) for r in ODD_ROWS if r[0]}, 64)
    assert packing.pack(odd_rows, jobs.tokenizer_path()).count() >= len(ODD_ROWS) and packing.pack(no_rows, jobs.tokenizer_path()).count() == 0


def test_token_file_round_trip(spark, folder, plain_ids):
    expected, at = [], 0
    for doc_id, text, _ in sorted(documents(spark, folder), key=lambda d: d[0]):
        ids = plain_ids(text)
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, jobs.token_file_round_trip(spark, folder).collect())) == expected


def test_token_files_of_odd_rows(spark, odd_rows, no_rows, plain_ids):
    path, empty = token_files.new_folder(spark), token_files.new_folder(spark)
    token_files.write_token_files(odd_rows, path, jobs.tokenizer_path())
    got = [(r["doc_id"], bytes(r["ids"])) for r in token_files.read_token_files(spark, path).collect()]
    assert sorted(got, key=str) == sorted(((r[0], plain_ids(r[1]).tobytes()) for r in ODD_ROWS), key=str)
    assert [bytes(r["ids"]) for r in token_files.read_document(spark, path, 6).collect()] == [plain_ids(ODD_ROWS[-1][1]).tobytes()]
    token_files.write_token_files(no_rows, empty, jobs.tokenizer_path())
    assert token_files.read_token_files(spark, empty).count() == 0
