"""A language model that mixes bit predictors, trained on the corpus it scores.

A text is a row of tokens: its words in lower case, then one end. Each token is written in bits. The
65,535 most frequent tokens (less those seen under four times) have a 16-bit code. Any other word is the code 0, then
either one of the corpus's other words, by its exact count, or a new word in bytes. Every
bit is predicted from counts under several contexts (the code so far, that with the ending of the word
before, and the one to five bytes before), found by hash. The predictions are mixed as logits,
with weights that depend on how often the longest context was seen. The weights start equal and are
refined in a few rounds over all that was counted, each token predicted from counts that leave it out.

Counts come from all training documents, and every word's count matters: those of words without a code are a table
that grows with the corpus, joined to the texts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import small_batches, written

CODE_BITS, ENDINGS = 16, 32
CODE_COUNT = 4  # rarer words are spelled, so the model learns how often new words come and how they look
SLOTS = 1 << 18  # per spelling context
SPELLINGS = 6
GATES = 12
CODE_ROUNDS, SPELLING_ROUNDS = 8, 3  # in which the mixing weights are refined
LN10 = np.float32(np.log(10))
REPEATS = 0.2  # how likely a token is one of its own text's, drawn again
END = b""
BLOCK = 1 << 14  # tokens scored at a time
KEPT_WORDS, KEPT_BYTES = 300_000, 32 << 20  # what a task remembers of the words it has met
HASH = np.uint64(0x9E3779B97F4A7C15)
# By byte and place: each of its bits, first the highest, and the hash of the bits before it.
BITS = np.arange(256)[:, None] >> (7 - np.arange(8)) & 1
BITS_BEFORE = (1 << np.arange(8) | np.arange(256)[:, None] >> (8 - np.arange(8))).astype(np.uint64) * HASH


def is_held_out(doc_id: int | None) -> bool:
    """Every seventh document, by the checksum of its id, is not learned from. A row without an id is."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def ending(word: bytes) -> int:
    """The class of a word's last two bytes."""
    return zlib.crc32(word[-2:]) % ENDINGS


def logit(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    ones = np.maximum(ones, 0) + 0.4
    return np.log(ones / (np.maximum(total, 0) + 0.8 - ones))


def repeats(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For word numbers in order: each token's share of the tokens before it, the distinct words and their counts."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    counts = np.diff(np.r_[starts, len(words)])
    times = np.empty(len(words), np.float32)
    times[order] = np.arange(len(words)) - np.repeat(starts, counts)
    return times / np.maximum(np.arange(len(words), dtype=np.float32), 1), ordered[starts], counts


class Mixer:
    """Weights for each gate, refined by the errors of the predictions. Logits have a row for each input."""

    def __init__(self, inputs: int):
        self.weights = np.full((GATES, inputs), 1.0 / inputs)

    @staticmethod
    def gate(seen: np.ndarray) -> np.ndarray:
        return np.minimum(np.log2(np.maximum(seen, 0) + 1).astype(np.int64), GATES - 1)

    def mix(self, logits: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return sum(w[gate] * x for w, x in zip(self.weights.astype(logits.dtype).T, logits))

    def slopes(self, logits: np.ndarray, gate: np.ndarray, bits: np.ndarray, times: np.ndarray | float = 1.0) -> np.ndarray:
        """By gate, how the log probability of these bits changes with the weights: its curvature and, last, its slope. They add up over parts."""
        one = 1 / (1 + np.exp(np.clip(-self.mix(logits, gate), -80, 80)))
        error, spread = (bits - one) * times, one * (1 - one) * times
        found = np.zeros((GATES, len(logits), len(logits) + 1))
        for g in np.flatnonzero(np.bincount(gate, minlength=GATES)):
            own = np.flatnonzero(gate == g)
            x = logits[:, own]
            found[g] = np.column_stack([(x * spread[own]) @ x.T, x @ error[own]])
        return found

    def refine(self, slopes: np.ndarray) -> None:
        """Go to where the slopes would vanish. Gates with little to learn from stay near equal weights."""
        inputs = self.weights.shape[1]
        pull = slopes[..., -1] - (self.weights - 1 / inputs)
        step = np.linalg.solve(slopes[..., :-1] + np.eye(inputs), pull[..., None])[..., 0]
        self.weights += np.clip(step, -0.5, 0.5)  # the curvature holds nearby only


def log10_of(bits: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """log10 of the probability that each bit was given."""
    return -np.logaddexp(0, np.where(bits == 1, -mixed, mixed)) / np.log(10)


def log10_product(factors: np.ndarray) -> np.ndarray:
    """log10 of each column's product, with one logarithm for eight rows, whose number must be a multiple of eight."""
    half = len(factors) // 2
    some = np.multiply(factors[:half], factors[half:], dtype=float)
    for _ in range(2):
        some = some[: len(some) // 2] * some[len(some) // 2 :]
    return np.log10(some).sum(0)


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes and closing line feeds: word number of each byte; for each of its bits the slots (a row per context) and the bit."""
    data = np.frombuffer(b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    slots, before = np.empty((SPELLINGS, len(data), 8), np.int64), BITS_BEFORE[data]
    context, same = np.zeros_like(data), np.ones(len(data), bool)
    for k in range(SPELLINGS):
        if k:
            same = same & (np.arange(len(data)) >= k) & (np.roll(owner, k) == owner)
            context = context * 0x10001B3 % (1 << 40) + np.where(same, np.roll(data, k), 0) + 1
        hashed = (context.astype(np.uint64) * np.uint64(256) * HASH)[:, None] + before
        slots[k] = (hashed >> np.uint64(40)).view(np.int64) & (SLOTS - 1)
        slots[k] += k * SLOTS
    return owner, slots.reshape(SPELLINGS, -1), BITS[data].ravel()


@dataclass
class Model:
    """What each task needs for scoring; its size is fixed by the constants above."""

    codes: dict[bytes, int]
    base: np.ndarray  # log10 of the smoothed frequency of each code's word
    code_scores: np.ndarray  # log10 probability by code and ending class
    logits: np.ndarray  # by spelling slot
    gates: np.ndarray
    mixer: Mixer
    new_share: float  # of the tokens without a code, how many are new words
    train_tokens: int
    distinct: int
    other_tokens: int  # training tokens without a code
    discount: float  # taken off each of their words' counts, for new words

    def text(self, before: np.ndarray, codes: np.ndarray, spelled: np.ndarray, again: np.ndarray) -> float:
        """log10 of a text's probability. spelled: what words without a code add; again: each token's share of those before it.

        Tokens follow their own word's ending, or all one class, as the text's language suggests. The sum over
        these choices, all as likely beforehand, is what an average gives whose weights follow the text so far.
        """
        total = np.zeros(ENDINGS + 1)
        for at in range(0, len(codes), BLOCK):
            part = slice(at, at + BLOCK)
            n = len(codes[part])
            drawn = again[part] > 0
            ways = np.ones((-(-n // 8) * 8, ENDINGS + 1), np.float32)
            own = ways[:n]
            own[:, :ENDINGS] = self.code_shares[codes[part]]
            own[:, ENDINGS] = own[np.arange(n), before[part]]
            own *= np.where(drawn, np.float32(1 - REPEATS) * np.exp(spelled[part] * LN10), 1)[:, None]  # other spellings are too small to multiply
            own += np.float32(REPEATS) * again[part, None]
            total += log10_product(ways)
            total += spelled[part][~drawn].sum(dtype=float) + (~drawn).sum() * np.log10(1 - REPEATS)
        total -= np.log10(1 - REPEATS)  # the first token cannot be drawn again
        return total.max() + np.log10(np.mean(10 ** (total - total.max())))

    @cached_property
    def code_shares(self) -> np.ndarray:
        """The probabilities of code_scores, worked out where they are needed."""
        return np.exp(np.maximum(self.code_scores, -30) * LN10)

    def spelled(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability that a token without a code is this word, spelled as a new one."""
        owner, slots, bits = spell(words)
        mixed = self.mixer.mix(self.logits[slots], self.gates[slots[-1]].astype(np.intp))
        odds = 1 + np.exp(np.minimum(np.where(bits == 1, -mixed, mixed), 80))
        whole = np.log10(np.multiply.reduce(odds.reshape(-1, 8), 1, dtype=float))  # one logarithm for each byte
        return np.log10(self.new_share) - np.bincount(owner, whole, len(words))


class Lexicon:
    """Numbers for the words that a task meets, with what scoring needs to know of each."""

    def __init__(self, model: Model):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.code, self.ending, self.size = (np.zeros(0, np.int64) for _ in range(3))
        self.key, self.spelled = np.zeros(0, np.int64), np.zeros(0)

    def learn(self, words: set[bytes]) -> None:
        if len(self.numbers) > KEPT_WORDS or self.size.sum() > KEPT_BYTES:
            self.clear()
        new = [w for w in words if w not in self.numbers]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        code = np.array([self.model.codes.get(w, 0) for w in new], np.int64)
        other = np.flatnonzero(code == 0)
        key, spelled = np.zeros(len(new), np.int64), np.zeros(len(new))
        for at in range(0, len(other), 1024):
            some = other[at : at + 1024]
            spelled[some] = self.model.spelled([new[i] for i in some])
        key[other] = [word_key(new[i]) for i in other]
        added = {"code": code, "ending": [ending(w) for w in new], "size": [len(w) + 1 for w in new], "key": key, "spelled": spelled}
        for name, values in added.items():
            setattr(self, name, np.concatenate([getattr(self, name), np.asarray(values, getattr(self, name).dtype)]))


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word follows each ending class in the training documents: word, before, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words, before = zip(*seen) if seen else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(before, pa.int32()), pa.array(list(seen.values()), pa.int64())], ["word", "before", "n"])

        endings: dict[bytes, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not is_held_out(doc_id):
                    words = tokens(text)
                    seen.update(zip(words, [0, *(endings.get(w) or endings.setdefault(w, ending(w)) for w in words[:-1])]))
            if len(seen) > 1_000_000:
                yield rows()
                seen.clear()
                endings.clear()
        yield rows()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word binary, before int, n long")
    return written(counted.groupBy("word", "before").agg(F.sum("n").alias("n")), "model-words")


def count_spellings(rare: DataFrame) -> np.ndarray:
    """Ones and totals per slot over all words without a code, each once, as a new word comes once."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, SPELLINGS * SLOTS))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                _, slots, bits = spell(part.column(0).to_pylist())
                for k in range(SPELLINGS):
                    own = slice(k * SLOTS, (k + 1) * SLOTS)
                    table[0, own] += np.bincount(slots[k] - own.start, bits, SLOTS)
                    table[1, own] += np.bincount(slots[k] - own.start, minlength=SLOTS)
        used = np.flatnonzero(table[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[0][used]), pa.array(table[1][used])], ["slot", "ones", "total"])

    sums = rare.select("word").mapInArrow(add, "slot long, ones double, total double").groupBy("slot").agg(F.sum("ones"), F.sum("total"))
    rows, table = sums.toArrow(), np.zeros((2, SPELLINGS * SLOTS))  # at most one row per slot
    for k in range(2):
        table[k][rows.column(0).to_numpy()] = rows.column(k + 1).to_numpy()
    return table


def fit_spellings(rare: DataFrame, counts: np.ndarray) -> Mixer:
    """The weights that predict the words without a code best, from all of them."""
    mixer, size = Mixer(SPELLINGS), counts.shape[1]
    # Each slot's logit once a word with a 0 there is left out, then the same for a 1.
    others = np.concatenate([logit(np.minimum(counts[0] - bit, counts[1] - 1), counts[1] - 1) for bit in (0, 1)]).astype(np.float32)
    shared = rare.sparkSession.sparkContext.broadcast((others, Mixer.gate(counts[1] - 1).astype(np.uint8)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (logits, gates), total = shared.value, np.zeros((GATES, SPELLINGS, SPELLINGS + 1))
        for batch in batches:
            for at in range(0, len(batch), 1024):
                _, slots, bits = spell(batch.column(0).slice(at, 1024).to_pylist())
                total += mixer.slopes(logits[slots + bits * size], gates[slots[-1]].astype(np.intp), bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "slope"])

    for _ in range(SPELLING_ROUNDS):
        sums = rare.select("word").mapInArrow(add, "at int, slope double").groupBy("at").agg(F.sum("slope").alias("slope")).orderBy("at").toArrow()
        if len(sums):  # one row for each number in the slopes
            mixer.refine(sums["slope"].to_numpy().reshape(GATES, SPELLINGS, -1))
    mixer.weights = mixer.weights.round(6)  # so that the order in which tasks end does not show
    return mixer


def code_scores(leaves: np.ndarray) -> np.ndarray:
    """log10 probability of every code after every ending class, from counts by class and code."""
    size = 1 << CODE_BITS
    trees = np.zeros((ENDINGS + 1, 2 * size))  # counts of all nodes of the code tree; the last one for all classes
    trees[:ENDINGS, size:], trees[-1, size:] = leaves, leaves.sum(0)
    for level in reversed(range(CODE_BITS)):
        low, high = 1 << level, 2 << level
        trees[:, low:high] = trees[:, 2 * low : 2 * high : 2] + trees[:, 2 * low + 1 : 2 * high : 2]
    mixer = Mixer(2)

    def predict(kind, node, less=0.0, bits=0):
        """Logits of both contexts and the gate; less: counts to leave out."""
        own, every = (logit(trees[k, 2 * node + 1] - less * bits, trees[k, node] - less) for k in (kind, -1))
        return np.stack([own, every]), Mixer.gate(trees[kind, node] - less)

    for _ in range(CODE_ROUNDS):
        slopes = np.zeros((GATES, 2, 3))
        for kind in range(ENDINGS):
            for bit in (0, 1):
                nodes = np.flatnonzero(trees[kind, bit::2][1:]) + 1  # those after which this bit came
                slopes += mixer.slopes(*predict(kind, nodes, 1.0, bit), bit, trees[kind, 2 * nodes + bit])
        mixer.refine(slopes)
    scores = np.zeros((ENDINGS, 1))
    for level in range(CODE_BITS):
        nodes = np.arange(1 << level, 2 << level)
        one = np.stack([mixer.mix(*predict(k, nodes)) for k in range(ENDINGS)])
        scores = np.stack([scores + log10_of(np.zeros(1), one), scores + log10_of(np.ones(1), one)], 2).reshape(ENDINGS, -1)
    return scores.astype(np.float32)


def train(words: DataFrame) -> tuple[Model, DataFrame]:
    """The model, and the words without a code with their counts (word, n)."""
    totals = written(words.groupBy("word").agg(F.sum("n").alias("n")), "model-totals")
    size = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = totals.where(F.col("n") >= CODE_COUNT).orderBy(F.col("n").desc(), "word").limit((1 << CODE_BITS) - 1)
    frequent = {bytes(r["word"]): r["n"] for r in top.collect()}  # a fixed number of words
    codes = {w: i for i, w in enumerate(sorted(frequent), 1)}
    table = words.sparkSession.createDataFrame(pa.table({"word": pa.array(codes, pa.binary()), "code": pa.array(codes.values(), pa.int32())}))
    coded = words.join(F.broadcast(table), "word", "left").groupBy("before", F.coalesce("code", F.lit(0)).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    leaves = np.zeros((ENDINGS, 1 << CODE_BITS))  # at most one row per class and code
    leaves[coded["before"].to_numpy(), coded["code"].to_numpy()] = coded["n"].to_numpy()
    rare = written(totals.join(F.broadcast(table), "word", "left_anti"), "model-other-words")

    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    others = rare.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words"), once.alias("once"), twice.alias("twice")).first()
    # Words seen once and twice tell how often a word comes that was never seen.
    discount = min(max(others["once"] / max(others["once"] + 2 * others["twice"], 1), 0.1), 0.9)
    new_share = discount * others["words"] / others["n"] if others["n"] else 1.0

    spelling = count_spellings(rare)
    mixer = fit_spellings(rare, spelling)
    base = np.log10((np.array([0, *(frequent[w] for w in codes)]) + 1) / (size[0] + size[1] + 1))
    scores = np.ascontiguousarray(code_scores(leaves).T)
    return Model(codes, base, scores, logit(*spelling).astype(np.float32), Mixer.gate(spelling[1]).astype(np.uint8), mixer, new_share, *size, others["n"], discount), rare


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents that are not held out, then score all.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (each token's smoothed
    frequency, in log10), score (log10 of the text's probability) and bits_per_byte. A null text is an
    end alone. Rows are scored one by one, so repeated rows and ids do no harm; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model, rare = train(count_words(texts))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, at = shared.value, TaskContext.get().partitionId() << 40
        known = Lexicon(m)
        for batch in small_batches(batches):
            rows = []
            split = [tokens(t) for t in batch.column(1).to_pylist()]
            known.learn(set().union(*split))
            for doc_id, words in zip(batch.column(0).to_pylist(), split):
                numbers = np.fromiter(map(known.numbers.__getitem__, words), np.int64, len(words))
                codes, before = known.code[numbers], np.r_[0, known.ending[numbers[:-1]]]
                again, distinct, counts = repeats(numbers)
                total = m.text(before, codes, known.spelled[numbers].astype(np.float32), again)
                coded = codes[codes > 0]
                other = known.code[distinct] == 0
                rows.append((at, doc_id, is_held_out(doc_id), len(words), len(coded), m.base[coded].sum(), total, known.size[numbers].sum(), known.key[distinct[other]], counts[other], known.spelled[distinct[other]]))
                at += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds], names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = ["row", "doc_id", "held_out", "n_tokens", "n_coded", "coded_base", "coded_score", "n_bytes", "key", "times", "spelled"]
    id_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    kinds = [pa.int64(), id_type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.float64())]
    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_coded long, coded_base double, coded_score double, n_bytes long, key array<bigint>, times array<bigint>, spelled array<double>"
    scored = written(texts.mapInArrow(run, schema), "model-scores")

    # Words without a code are too many to send to each task, so their exact counts are joined to the texts' words.
    # So far such a word counts as a new one; where it is known, its own share is added at its first place in a text.
    keyed = rare.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array(map(word_key, b.column(0).to_pylist()), pa.int64()), b.column(1)], ["key", "n"]) for b in batches), "key long, n long")
    seen = scored.select("row", F.inline(F.arrays_zip("key", "times", "spelled"))).join(keyed, "key")
    gain = F.log10((F.col("n") - model.discount) / float(max(model.other_tokens, 1))) - F.col("spelled")
    found = seen.groupBy("row").agg(
        F.sum("times").alias("n_found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("found_base"),
        F.sum(F.when(gain > 300, gain).otherwise(F.log10(1 + F.pow(F.lit(10.0), F.least(gain, F.lit(300.0)))))).alias("gained"),
    )
    or_zero = lambda name: F.coalesce(name, F.lit(0))
    others = or_zero("found_base") - (F.col("n_tokens") - F.col("n_coded")) * float(np.log10(model.train_tokens + model.distinct + 1))
    rows = scored.join(found, "row", "left").withColumn("score", F.col("coded_score") + or_zero("gained"))
    return rows.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_coded") + or_zero("n_found")).alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("coded_base") + others).alias("base_score"), "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
