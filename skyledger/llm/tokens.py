"""Token ids of whole texts by a public tokenizer file, fast enough for large corpora.

The tokenizer never joins characters across white space, so a text's ids are its words' ids in a
row. Each worker remembers the ids of words it has seen and hands only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from functools import cache
from struct import pack
from unicodedata import is_normalized

import numpy as np

END_ID = 2
REMEMBERED = 300_000
GROUP = 300  # texts split at a time; their words take several times the texts' memory
TRAILING = b".,;:!?#*$%&|<>)"
LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")


class WordEncoder:
    """Encodes texts with the tokenizer in `path`, as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks beside this one use the other cores
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters: dict[int, str] = {}  # a letter's bytes, as the vocabulary spells them
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty. No special tokens are added."""
        return [ids for at in range(0, len(texts), GROUP) for ids in self._encode(texts[at : at + GROUP])]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        # Lower case is the tokenizer's own first step; only A-Z is lowered here. Special tokens are
        # matched before that step, so texts that might hold one go to the tokenizer whole.
        split = [t if t and "<|" in t else (t or "").encode().lower().split() for t in texts]
        known = self.known
        self._learn({w for words in split if isinstance(words, list) for w in words if w not in known})
        ids = [b"".join(map(self.known.__getitem__, words)) if isinstance(words, list) else self._whole([words])[0] for words in split]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return ids

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[bytes]) -> None:
        """Letters and the signs behind them are never one token, so "word." is looked up as "word" and "."."""
        parts = {w: (w[: len(stem)], w[len(stem) :]) for w in new if (stem := w.rstrip(TRAILING)) and stem != w and stem[-1] in LETTERS}
        single = {p for pair in parts.values() for p in pair if p not in self.known} | {w for w in new if w not in parts}
        mixed = []
        for w in single:
            if (text := w.decode()).isalpha() and text == text.lower() and is_normalized("NFC", text):
                self.known[w] = self._letters(text)
            else:
                mixed.append(w)
        self.known.update(zip(mixed, self._whole([w.decode() for w in mixed]), strict=True))
        self.known.update({w: self.known[a] + self.known[b] for w, (a, b) in parts.items()})

    def _letters(self, text: str) -> bytes:
        """A normalised word of letters only is one piece for the tokenizer's model, without its other steps."""
        if not text.isascii():
            for c in set(map(ord, text)) - self.letters.keys():
                self.letters[c] = self.byte_level.pre_tokenize_str(chr(c))[0][0]
            text = text.translate(self.letters)
        ids = [t.id for t in self.model.tokenize(text)]
        return pack(f"<{len(ids)}I", *ids)


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(path)
