"""Byte-level BPE as a finite-state transducer, and decoding as a stream.

The merges decide for every two tokens whether they may stand side by side. A text has exactly one
row of tokens in which all neighbours may, and that row is its encoding. So a transducer reads the
bytes once: it follows every token that may be open at a byte, and hands out a token as soon as all
rows still possible agree on it, which is at most a few tokens later. Its states are made when a
text first needs them, and kept for the next texts.

An encoder that is given whole pieces never looks at a byte twice, so a piece of any length takes
time in proportion to it.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched
from struct import pack

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import small_batches

# The pieces of a text that are encoded by themselves.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No piece goes across the start of white space, so texts are looked up in these larger parts first.
PART = regex.compile(r"\s*\S+|\s+")
MAX_STATES = 100_000
SHORT = 64
MAX_PARTS = 400_000
START = -1  # stands for "no token before"


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and its id, which is also the order of its merge: lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Turns the bytes of one piece into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # All beginnings of tokens as a tree: by node and byte the next node, and by node the token that ends there.
        self.tree: dict[int, int] = {}
        self.ends: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.tree.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(None)
            self.ends[node] = rank
        self.inner = {key >> 8 for key in self.tree}
        self.edges: dict[tuple[int, int], list[int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.apart: dict[int, bool] = {}
        first = (START, [((), 0)])
        self.numbers: dict[tuple, int] = {(START, ((), 0)): 0}  # state -> its number
        self.states = [first]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}  # by state and byte: next state, tokens handed out
        self.rest: list[tuple[int, ...]] = [()]  # tokens still due if the piece ends in this state

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self._forget()
        state, ids, steps = 0, [], self.steps
        for at, byte in enumerate(piece):
            step = steps.get(state << 8 | byte)
            if step is None:
                step = self._step(state, byte)
                if len(piece) - at <= SHORT:  # an end that is new may never come again, so only its first step is kept
                    return [*ids, *step[1], *self._end(step[0], piece[at + 1 :])]
            state, ready = step
            if ready:
                ids += ready
        ids += self.rest[state]
        return ids

    def _end(self, state: int, piece: bytes) -> tuple[int, ...]:
        """The tokens due from a state to the end of a piece, without making states."""
        last, rows = self.states[state]
        for byte in piece:
            rows = self._follow(last, rows, byte)
        return rows[-1][0]

    def _follow(self, last: int, rows: list[tuple[tuple[int, ...], int]], byte: int) -> list[tuple[tuple[int, ...], int]]:
        """The rows of tokens that are possible after one more byte. In the last of them, no token is open."""
        tree, ends, inner, known, longer, complete = self.tree, self.ends, self.inner, self.apart, [], None
        for tokens, node in rows:
            node = tree.get(node << 8 | byte)
            if node is None:
                continue
            if complete is None and (token := ends[node]) is not None:
                left = tokens[-1] if tokens else last
                apart = known.get(left << 32 | token)
                if apart or (apart is None and self._stay_apart(left, token)):
                    complete = (*tokens, token)
            if node in inner:
                longer.append((tokens, node))
        longer.append((complete, 0))
        return longer

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out and keep where a byte leads. A state is the last token handed out and, for each row of
        tokens that is still possible, its tokens since then and how far its open token has come."""
        last, rows = self.states[state]
        following = self._follow(last, rows, byte)
        complete = following[-1][0]
        agreed = 0
        if following[0][0]:  # mostly the row whose open token is longest has no others to hand out yet
            while all(len(tokens) > agreed and tokens[agreed] == complete[agreed] for tokens, _ in following):
                agreed += 1
            if agreed:
                last, following = complete[agreed - 1], [(tokens[agreed:], node) for tokens, node in following]
        key = (last, *following)
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append((last, following))
            self.rest.append(complete[agreed:])
        step = self.steps[state << 8 | byte] = number, complete[:agreed]
        return step

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens as they are when they stand side by side."""
        apart = self.apart[left << 32 | right] = left == START or self._no_merge_between(self._edge(left, 1), self._edge(right, 0))
        return apart

    def _no_merge_between(self, left: list[int], right: list[int]) -> bool:
        """Replay what stands on both sides of the border, from single bytes up to the whole tokens."""
        i = j = 0
        never = len(self.ranks) + 256
        while True:
            grows_left = left[i + 1] if i + 1 < len(left) else never
            grows_right = right[j + 1] if j + 1 < len(right) else never
            merge = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], never)
            if merge < grows_left and merge <= grows_right and merge < never:  # of equal merges the leftmost comes first
                return False
            if grows_left == grows_right == never:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one end of a token while it is merged, shortest first."""
        edge = self.edges.get((token, side))
        if edge is None:
            shorter = self._edge(self._halves(token)[side], side) if len(self.tokens[token]) > 1 else []
            edge = self.edges[token, side] = [*shorter, token]
        return edge

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        parts = [self.ranks[bytes((b,))] for b in self.tokens[token]]
        while len(parts) > 2:
            merged = [self.ranks.get(self.tokens[a] + self.tokens[b], len(self.ranks) + 256) for a, b in zip(parts, parts[1:])]
            at = merged.index(min(merged))
            parts[at : at + 2] = [merged[at]]
        return parts[0], parts[1]


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids; special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.transducer = Transducer(read_ranks(path))
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.known_pieces.get(piece)
        if ids is None:
            ids = self.known_pieces[piece] = pack_ids(self.transducer.encode(piece.encode()))
        return ids

    def encode(self, text: str | None) -> bytes:
        parts, known = PART.findall(text or ""), self.known
        for part in parts:
            if part in known:
                continue
            known[part] = b"".join(map(self._piece, self.pieces.findall(part)))
        ids = b"".join(map(known.__getitem__, parts))
        for memory in (known, self.known_pieces):
            if len(memory) > MAX_PARTS:
                memory.clear()
        return ids


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker."""
    return TextEncoder(path)


@cache
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """The text of ids, part by part, however long it is.

    A token may end inside a character: the decoder's state keeps the bytes of an unfinished one until the
    next tokens finish it. Bytes that are no UTF-8 become U+FFFD; an unknown id raises a KeyError.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, step):
        yield decoder.decode(b"".join(map(tokens.__getitem__, some)))
    yield decoder.decode(b"", final=True)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and n_tokens of every text.

    A null or empty text has no ids. Each row is encoded by itself, so repeated rows, ties and null ids
    stay as they are; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [text_encoder(ranks_path).encode(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())], ["doc_id", "ids", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"doc_id {kind}, ids binary, n_tokens long")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids, n_tokens as encode_texts gives them, and the text that the ids stand for. Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(ranks_path)
        for batch in small_batches(batches):
            texts = ["".join(decode_stream(memoryview(ids or b"").cast("I"), tokens)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "n_tokens", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(decode, f"doc_id {kind}, ids binary, n_tokens long, text string")
