"""Byte-pair encoding by dynamic programming over the prefixes of a word, and decoding.

Each prefix of a word has exactly one last token in its encoding. A suffix
automaton of the vocabulary finds the tokens that end at each position; the
last token of a prefix is the one that is compatible with the last token of
what comes before it, that is, if no merge across their border would come
earlier than the merges that made the two. Following these tokens back from the
end of the word gives its ids. No merge list is replayed.

Reads tokenizer files of the ``tokenizers`` library that cut words by a pattern
(kept matches), spell them in byte letters and mark word ends by a suffix.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame

from kestrel.llm.text import map_texts

#: Distinct words whose tokens a Python worker remembers at once (about 100 MB).
REMEMBERED_WORDS = 250_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    letters, free = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in shown else free))
        free += byte not in shown
    return letters


class BpeCodec:
    """Encodes and decodes texts with the vocabulary and merges of one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.spelling = dict(enumerate(letters))
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        split = next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.strings = {i: token for token, i in self.vocab.items()} | {i: token for token, i in self.added.items()}

        #: For each pair of tokens: when it merges, and into what. For each token: its two halves and when they merged.
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.lengths: dict[int, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (self.vocab[left], self.vocab[right]), self.vocab[left + right]
            self.merged.setdefault(pair, (rank, whole))
            self.halves.setdefault(whole, (*pair, rank))

        # A word end counts as one more letter, which no other token has.
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            ends = token != self.end and token.endswith(self.end)
            self.automaton.add_word(token[: -len(self.end)] + " " if ends else token, i)
            self.lengths[i] = len(token) - len(self.end) * ends
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.remembered: dict[str, tuple[bytes, str]] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens next to each other are left as they are by the merges."""
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        if len(self.compatible) > 1_000_000:
            self.compatible.clear()
        # Go back in time: the pieces at the border are taken apart, latest merge first.
        never = len(self.halves)
        x, y, x_until, y_until, apart = left, right, never, never, True
        while apart:
            rank, _ = self.merged.get((x, y), (never, 0))
            # Of equal merges the leftmost comes first: one that takes x from the left beats this one, one that takes y does not.
            if rank < never and rank < x_until and rank <= y_until:
                apart = False
                break
            x_halves, y_halves = self.halves.get(x), self.halves.get(y)
            if x_halves is None and y_halves is None:
                break
            if y_halves is None or (x_halves is not None and x_halves[2] >= y_halves[2]):
                x, x_until = x_halves[1], x_halves[2]
            else:
                y, y_until = y_halves[0], y_halves[2]
        self.compatible[left, right] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, which is spelled in byte letters."""
        # last[n]: the last token of the first n letters; the whole word, with its end, comes after them.
        last: list[int | None] = [None] * (len(word) + 2)
        for place, token in self.automaton.iter(word + " "):
            start = min(place + 1, len(word)) - self.lengths[token]
            if last[place + 1] is None and (start == 0 or (last[start] is not None and self.stays_apart(last[start], token))):
                last[place + 1] = token
        ids, token, place = [], last[-1], len(word)
        while place:
            ids.append(token)
            place -= self.lengths[token]
            token = last[place]
        return ids[::-1]

    def remember(self, word: str) -> tuple[bytes, str]:
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        ids = self.encode_word(word.encode().decode("latin-1").translate(self.spelling))
        value = self.remembered[word] = struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.strings.get, ids))
        return value

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text as little-endian 32-bit integers, and the text that they decode to."""
        found: list[tuple[bytes, str]] = []
        known = self.remembered.get
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.added:
                found.append((struct.pack("<I", self.added[part]), part))
                continue
            part = unicodedata.normalize("NFC", part)
            # Letter by letter where a capital sigma would otherwise depend on its place in the word.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            found += [known(word) or self.remember(word) for word in self.words.findall(part)]
        return b"".join([ids for ids, _ in found]), " ".join([decoded for _, decoded in found])


@lru_cache(maxsize=1)
def codec(spec: str) -> BpeCodec:
    """One codec for all tasks of a Python worker."""
    return BpeCodec(json.loads(spec))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode whole texts, and decode the ids again.

    `tokenizer_file` is read where the job is started, and its contents are sent
    to the executors. Returns one row per row of `docs`: doc_id, ids (token ids
    as little-endian unsigned 32-bit integers) and decoded (token strings joined
    by one space, as a tokenizer without decoder gives them). Special tokens are
    added nowhere, and recognised where they stand in a text. Null counts as
    empty, which has no tokens; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches):
        for ids, texts in batches:
            encoded = [codec(spec.value).encode(text.decode("utf-8", "replace")) for text in texts]
            yield {"doc_id": ids, "ids": [e[0] for e in encoded], "decoded": [e[1] for e in encoded]}

    return map_texts(docs, "doc_id long, ids binary, decoded string", work)
