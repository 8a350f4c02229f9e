"""Find benchmark passages in documents, also where single words were replaced.

Spaced seeds: a mask looks at some of the words of a window and ignores the
rest, so a replaced word spoils only the seeds that look at it. Where the seed
hashes of a document and a benchmark item agree, the item is laid along the
document at that place and the words are compared one by one. An item too short
for seeds is found where all its words stand in a row. In scripts that put no
spaces between words, each character counts as a word.

The benchmark is the query set: it is read in blocks of bounded size, and each
block is sent to all documents. Documents are never shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import map_texts, window_hashes, word_hashes

#: Positions that each mask looks at.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8))
#: An overlap counts if so many words in a row (or the whole item, if it is shorter) agree in this share.
OVERLAP_WORDS = 12
AGREEMENT = 0.8
#: Items shorter than this many words are found only word for word.
SEEDED_WORDS = 8
BLOCK_BYTES = 4_000_000
#: Marks that are cut from words before they are compared.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: UTF-8 of Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters, and of the punctuation between the last two.
UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbf].|\xe1(?:[\x80\x81\x9e\x9f].|\x82[\x80-\x9f])|\xe3(?:\x80[\x85-\x87]|[\x81-\x83\x87\x90-\xbf].)"
    rb"|[\xe4-\xe9]..|\xef[\xa4-\xab].|\xf0[\xa0-\xb3]..", re.S
)
WIDE_PUNCTUATION = re.compile(rb"\xe3\x80[\x80-\x84\x88-\x9f]|\xef\xbc[\x81-\x8f\x9a-\xa0]")


def plain_words(text: bytes) -> np.ndarray:
    """Hashes of words without punctuation, A-Z in lower case; of single characters where a script has no spaces."""
    text = text.translate(None, PUNCTUATION)
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(rb" \g<0> ", WIDE_PUNCTUATION.sub(b" ", text))
    return word_hashes(text, lower=True)


class SeedIndex:
    """Seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        texts = [(item, plain_words(text)) for item, text in items]
        self.items = [(item, words) for item, words in texts if len(words) >= SEEDED_WORDS]
        #: Of each length: items by the hash of all their words, and these hashes in order.
        short: dict[int, dict[int, list[int]]] = {}
        for item, words in texts:
            if 0 < len(words) < SEEDED_WORDS:
                key = int(window_hashes(words, tuple(range(len(words))))[0])
                short.setdefault(len(words), {}).setdefault(key, []).append(item)
        self.short = [(n, found, np.array(sorted(found), np.uint64)) for n, found in short.items()]
        self.seeds = []
        for mask in MASKS:
            found = [window_hashes(words, mask) for _, words in self.items]
            sizes = [len(f) for f in found]
            keys = np.concatenate([np.zeros(0, np.uint64), *found])
            which = np.repeat(np.arange(len(sizes)), sizes)
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)]).astype(np.int64)
            order = np.argsort(keys, kind="stable")
            self.seeds.append((mask, keys[order], which[order], place[order]))

    def overlaps(self, words: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """For each item found in a document: first word of the overlap, words in it, and how many agree."""
        lines = set()
        for mask, keys, which, place in self.seeds:
            own = window_hashes(words, mask)
            if not len(own) or not len(keys):
                continue
            first = np.searchsorted(keys, own)
            hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == own)
            last = np.searchsorted(keys, own[hits], side="right")
            for at, low, high in zip(hits.tolist(), first[hits].tolist(), last.tolist(), strict=True):
                lines.update(zip(which[low:high].tolist(), (at - place[low:high]).tolist(), strict=True))
        best: dict[int, tuple[int, int, int]] = {}
        for which, start in lines:
            item, text = self.items[which]
            low, high = max(start, 0), min(start + len(text), len(words))
            same = words[low:high] == text[low - start : high - start]
            width = min(OVERLAP_WORDS, len(text))
            total = np.concatenate([[0], np.cumsum(same)])
            if len(same) >= width and (total[width:] - total[:-width]).max() >= AGREEMENT * width:
                found = (low, high - low, int(same.sum()))
                best[item] = max(best.get(item, found), found, key=lambda f: (f[2], -f[0]))
        for n, items, keys in self.short:
            own = window_hashes(words, tuple(range(n)))
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            seen, first = np.unique(own[keys[at] == own], return_index=True)
            places = np.flatnonzero(keys[at] == own)[first]
            for key, start in zip(seen.tolist(), places.tolist(), strict=True):
                for item in items[key]:
                    found = (start, n, n)
                    best[item] = max(best.get(item, found), found, key=lambda f: (f[2], -f[0]))
        return best


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain.

    `benchmark` has item_id and text. Returns one row for each document and item
    found in it: doc_id, item_id, start_word, n_words (the stretch along which
    the item was laid) and n_equal (words that agree there), for the best place.
    Documents without any have no row. Null texts count as empty. Items of fewer
    than eight words are found only if all their words agree; one of a single
    common word is found in every document that has it. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    schema = "doc_id long, item_id long, start_word long, n_words long, n_equal long"

    def against(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(SeedIndex([(r.item_id, bytes(r.text)) for r in part]))

        def work(batches):
            for ids, texts in batches:
                rows = [
                    (doc, item, *found)
                    for doc, text in zip(ids, texts, strict=True)
                    for item, found in sorted(sent.value.overlaps(plain_words(text)).items())
                ]
                yield {name: [row[i] for row in rows] for i, name in enumerate(("doc_id", "item_id", "start_word", "n_words", "n_equal"))}

        return map_texts(docs, schema, work)

    return reduce(DataFrame.union, map(against, range(blocks)))
