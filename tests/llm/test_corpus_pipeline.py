"""Each stage of the corpus pipeline on rows made up for the tests: nulls, repeated rows and clashing column names."""

import pytest

import corpus_pipeline

GOOD = "\n".join(f"Line {i} tells something{i} new{i} about its own{i} matter{i} and ends{i} well." for i in range(12))


@pytest.fixture(scope="module")
def rows(spark):
    texts = [(1, GOOD), (2, GOOD), (2, GOOD), (3, None), (4, ""), (5, GOOD.replace("matter", "subject")), (None, GOOD + " Once more without an id.")]
    return spark.createDataFrame([(i, t, "en", None if i == 5 else "a", len(t or ""), "x", i) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, cleaned string, row long")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns_and_take_any_rows(spark, rows, name, stage):
    kept = stage(spark, rows, "")
    assert kept.columns == rows.columns
    got = kept.collect()
    assert all(r["cleaned"] == "x" and r["row"] == r["doc_id"] for r in got)
    assert stage(spark, rows.where("false"), "").count() == 0
    ids = sorted(r["doc_id"] or 0 for r in got)
    if name == "quality rules":
        assert ids == [0, 1, 2, 2, 5] and all(r["n_chars"] == len(r["text"]) for r in got)
    if name == "exact copies":
        assert ids == [0, 2, 4, 5]


def test_packing_takes_every_row(spark, rows):
    pieces = corpus_pipeline.pack_sequences(spark, rows, "").collect()
    assert sorted(r["doc_id"] or 0 for r in pieces if r["start"] == 0) == [0, 1, 2, 2, 3, 4, 5]
    assert corpus_pipeline.pack_sequences(spark, rows.where("false"), "").count() == 0
