"""Aligning two tokenizers over the same texts, and counting which tokens go together.

Both tokenizers cut a text's bytes. Where both cut at the same place, a group ends; two tokens are
linked if their bytes overlap. Most groups are one token of each kind with the same bytes. For those
the pair follows from the first token alone, so they are counted in one vector as long as the first
vocabulary, and only the other pairs are shuffled.

A pair's count is the number of documents that hold it. Every document needs the counts of its own
pairs, so documents are dealt into blocks of bounded size, and each block gets the counts of its pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import small_batches, written

MAX_PARTS = 300_000
BLOCK_PAIRS = 1_000_000  # pairs of a block; one longer document is a block of its own

ALIGNED = "doc_id {kind}, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level BPE file (a) and a piece model (b) and links their tokens.

    White space is never inside a token of either kind, so texts are aligned part by part and each
    part is worked out once.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks beside this one use the other cores
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = byte_letters()
        names = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size(with_added_tokens=True))]
        self.bytes_a = [bytes(letters[c] for c in name) if letters.keys() >= set(name) else name.encode() for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes((int(p[3:5], 16),)) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # Bytes that are both a piece and a fallback byte stand for the piece, which the model prefers.
        ids_b = {token: i for i, token in sorted(enumerate(self.bytes_b), key=lambda x: not self.b.is_byte(x[0]))}
        self.same = np.array([ids_b.get(token, -1) for token in self.bytes_a])
        # A part ends before a space, and before a line feed if no piece joins that to anything.
        joined = any(b"\n" in token and len(token) > 1 for token in self.bytes_b)
        if any(b" " in token.lstrip(b" ") for token in self.bytes_b):
            raise ValueError(f"{path_b} has pieces with a space inside, so texts can't be aligned part by part")
        cuts = " " if joined else r" \n"
        self.parts = regex.compile(rf"\s*\S+(?:[^\S{cuts}]\s*\S*)*|\s+")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)  # tokens a, tokens b, groups, links, whether a token's bytes got lost
        self.links = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def split(self, texts: list[str | None]) -> list[list[str]]:
        """Each text's parts, all of them known from now on."""
        if len(self.known) > MAX_PARTS:
            self._forget()
        split = [self.parts.findall(" " + text) if text else [] for text in texts]
        new = list({part: None for parts in split for part in parts if part not in self.known})
        if new:
            ids_a = self.a.encode_batch_fast(new, add_special_tokens=False)
            found = [self._align(part, a.ids, b) for part, a, b in zip(new, ids_a, self._pieces(new))]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.groups += [groups for groups, _, _ in found]
            self.sizes = np.concatenate([self.sizes, np.array([sizes for _, sizes, _ in found])])
            self.links = np.concatenate([self.links, np.fromiter((x for _, _, links in found for x in links), np.int64)])
            self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 3])])
        return split

    def _pieces(self, parts: list[str]) -> list[list[int]]:
        """The model puts a space before each text: the one that a part begins with, or else a piece of its own."""
        ids = self.b.encode([part.removeprefix(" ") for part in parts], num_threads=1)
        space = [self.b.piece_to_id("▁")]  # it puts none before an empty text
        return [(x or space) if part.startswith(" ") else x[1:] for part, x in zip(parts, ids)]

    def _align(self, part: str, a: list[int], b: list[int]) -> tuple[str, tuple[int, ...], list[int]]:
        """The part's groups as text, its sizes, and its links as one number for each pair."""
        bytes_a, bytes_b, n_b = self.bytes_a, self.bytes_b, len(self.bytes_b)
        whole = part.encode()
        if b"".join([bytes_a[x] for x in a]) != whole or b"".join([bytes_b[x] for x in b]) != whole:
            return "", (0, 0, 0, 0, 1), []
        links, groups, i, j, from_i, from_j = [], [], 0, 0, 0, 0
        end_a, end_b = len(bytes_a[a[0]]), len(bytes_b[b[0]])
        while True:
            links.append(a[i] * n_b + b[j])
            ends_a, ends_b = end_a <= end_b, end_b <= end_a
            i, j = i + ends_a, j + ends_b
            if ends_a and ends_b:
                groups.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
                from_i, from_j = i, j
                if i == len(a):
                    return ";".join(groups), (len(a), len(b), len(groups), len(links), 0), links
            if ends_a:
                end_a += len(bytes_a[a[i]])
            if ends_b:
                end_b += len(bytes_b[b[j]])

    def document(self, parts: list[str]) -> tuple[list[int], str, np.ndarray, np.ndarray]:
        """Its sizes, the hash of its groups, its different pairs and how often each is linked."""
        at = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        *sizes, lost = self.sizes[at].sum(axis=0).tolist()
        if not parts or lost:
            return [0, 0, 0, 0], "", self.links[:0], self.links[:0]
        n = self.sizes[at, 3]
        links = self.links[np.repeat(self.starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        groups = ";".join([self.groups[k] for k in at.tolist()])
        return sizes, hashlib.sha256(groups.encode()).hexdigest(), *np.unique(links, return_counts=True)


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(path_a, path_b)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def _flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else np.concatenate([np.zeros(0, int), *(c.value_lengths().to_numpy(zero_copy_only=False) for c in column.chunks)])
    values = column.flatten() if isinstance(column, pa.Array) else pa.chunked_array([c.flatten() for c in column.chunks], pa.int64())
    return values.to_numpy(), np.repeat(np.arange(len(sizes)), sizes.astype(int))


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens of both kinds in groups of equal bytes: the columns of ALIGNED.

    pairs holds a * (size of vocabulary b) + b for each different linked pair, times how often it is linked.
    Null and empty texts have no tokens, nor have texts that a tokenizer does not give back whole; their
    sizes are 0 and their hash is an empty string. Rows are aligned one by one: repeated rows and null
    ids stay. Other columns are not read.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_both = aligner(path_a, path_b)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in small_batches(batches):
            found = [with_both.document(parts) for parts in with_both.split(batch.column(1).to_pylist())]
            blocks = []
            for _, _, pairs, _ in found:
                if held and held + len(pairs) > BLOCK_PAIRS:
                    block, held = block + 1, 0
                held += len(pairs)
                blocks.append(block)
            sizes = np.array([sizes for sizes, *_ in found], np.int64)
            columns = [batch.column(0), pa.array(blocks, pa.int64()), *map(pa.array, sizes.T.copy()), pa.array([x[1] for x in found]), _lists([x[2] for x in found]), _lists([x[3] for x in found])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    schema = ALIGNED.format(kind=docs.schema[id_col].dataType.simpleString())
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(aligned, schema)


def count_pairs(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """In how many documents each pair occurs, in parts: rows of block, pair and docs for unlike tokens, and
    for tokens of equal bytes one vector by the first token (column exact) for each task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, n_b = aligner(path_a, path_b).same, len(aligner(path_a, path_b).bytes_b)
        exact = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs, row = _flat(batch.column(1))
            a, b = np.divmod(pairs, n_b)
            alike = same[a] == b
            exact += np.bincount(a[alike], minlength=len(same))
            blocks = batch.column(0).to_numpy()[row[~alike]]
            order = np.lexsort((pairs[~alike], blocks))
            keys = np.stack([blocks[order], pairs[~alike][order]])
            first = np.flatnonzero(np.diff(keys, axis=1, prepend=-1).any(axis=0))
            docs = np.diff(first, append=keys.shape[1])
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys[:, first]), pa.array(docs), pa.nulls(len(first), pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64())] * 3 + [pa.array([exact.tolist()], pa.list_(pa.int64()))], names)

    names = ["block", "pair", "docs", "exact"]
    return aligned.select("block", "pairs").mapInArrow(counted, "block long, pair long, docs long, exact array<bigint>")


def score_pairs(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the two tokenizers fit each other in each document, judged by all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to the partner that most documents link the
    first token to, ties included), count_sum (the documents of each link's pair, summed) and groups_sha256.
    Rows are treated as in `align`.
    """
    aligned = written(align(docs, path_a, path_b, id_col, text_col), "aligned-tokens")
    counts = written(count_pairs(aligned, path_a, path_b), "pair-counts")
    with_both = aligner(path_a, path_b)
    n_a, n_b = len(with_both.bytes_a), len(with_both.bytes_b)

    # Both vectors are as long as the first vocabulary, whatever the number of documents.
    exact, best = np.zeros(n_a, np.int64), np.zeros(n_a, np.int64)
    for r in counts.select(F.posexplode("exact").alias("a", "docs")).where("docs > 0").groupBy("a").agg(F.sum("docs").alias("docs")).collect():
        exact[r["a"]] = r["docs"]
    in_blocks = counts.where("pair is not null")
    totals = written(in_blocks.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-totals")
    for r in totals.groupBy(F.floor(F.col("pair") / n_b).alias("a")).agg(F.max("docs").alias("docs")).collect():
        best[r["a"]] = r["docs"]
    best = np.maximum(best, exact)
    same = with_both.same

    def scored(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        codes, row = _flat(documents["pairs"])
        times, _ = _flat(documents["times"])
        a, b = np.divmod(codes, n_b)
        alike = same[a] == b
        docs = np.where(alike, exact[a], 0)
        order = np.argsort(pairs["pair"].to_numpy())
        docs[~alike] = pairs["docs"].to_numpy()[order][np.searchsorted(pairs["pair"].to_numpy()[order], codes[~alike])]

        def per_document(values: np.ndarray) -> pa.Array:
            before = np.concatenate([[0], np.cumsum(values)])
            return pa.array(before[np.searchsorted(row, np.arange(len(documents)), "right")] - before[np.searchsorted(row, np.arange(len(documents)))])

        sums = [per_document(np.where(docs == best[a], times, 0)), per_document(times * docs)]
        return pa.table([*(documents[c] for c in kept[:5]), *sums, documents["groups_sha256"]], kept)

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in kept[1:-1]) + ", groups_sha256 string"
    known = in_blocks.select("block", "pair").join(totals, "pair")
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(scored, schema)
