"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last return the columns
of documents, so stages can be left out or put elsewhere. `run` writes each stage's result and reads it
back for the next one.

Null texts count as empty, and quality rules reject them. Repeated rows are exact copies, of which one stays.
Rows without an id are judged by their text alone. Other columns pass through whatever their names, and an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import columns, exact_dedup, jobs, line_cleaning, mixing, near_dedup, packing


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take failing lines out of each text, and reject documents that are bad or lose too much."""
    judged = line_cleaning.clean_lines(docs).where("kept")
    changed = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return judged.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.mark_copies(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each component of near copies. Rows without an id stay."""
    copies = near_dedup.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(columns.written(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share."""
    return mixing.mix(docs).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the token ids of all documents into training sequences."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", clean),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = columns.read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = columns.written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
