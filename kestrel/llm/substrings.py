"""Remove passages that repeat across or within documents.

A window is a run of consecutive words of one document. A word goes if a window
that covers it has the same words as a window that starts earlier: in a document
with a smaller id, or further up in the same one.

An index of the whole corpus would have to meet every document in every shard.
Here the content decides the shard instead, so that equal windows always meet in
one place:

* Each window is represented by its anchor, the least hash among its short word
  groups. Neighbouring windows mostly share their anchor and form a stretch.
  Only anchors that occur more than once are looked at further.
* Of stretches with equal words, all but the first go as a whole. These are most
  of the repeats, and need no text.
* Stretches that share an anchor but not all words overlap in part. Their first
  copies go to the anchor's shard, where an FM-index over them finds by backward
  search where each window stands first.
* If thousands of different stretches share an anchor, as around a passage that
  a large part of the documents quote, their windows are grouped one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.fm_index import FmIndex
from kestrel.llm.text import POWERS, map_texts, mix, stored, window_hashes, word_hashes

WINDOW = 20
#: Words in the groups whose least hash is a window's anchor.
GROUP = 5
#: Different stretches with one anchor that a shard takes, and stretches in a shard on average.
SHARED, SHARD = 2_000, 3_000


def stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, digest of all words, first window and number of windows of each stretch of a document."""
    groups = window_hashes(hashes, tuple(range(GROUP)))
    width = window - GROUP + 1
    if len(groups) < width:
        return (np.zeros(0, np.int64),) * 4
    # The place in the lower bits makes the first of equal groups the least.
    bits = np.uint64(max(1, len(groups).bit_length()))
    least, covered = (groups >> bits << bits) | np.arange(len(groups), dtype=np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sizes = np.diff(np.append(starts, len(place)))
    # A digest of any stretch of words, from sums over the beginnings of the document.
    POWERS.reach(len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * POWERS.up[: len(hashes)])])
    digest = (sums[starts + sizes + window - 1] - sums[starts]) * POWERS.down[starts]
    digest = mix(digest + mix((place[starts] - starts + (sizes << 32)).astype(np.uint64)))
    return groups[place[starts]].view(np.int64), digest.view(np.int64), starts, sizes


def anchored(docs: DataFrame, window: int) -> DataFrame:
    def work(batches):
        for ids, texts in batches:
            found = [stretches(word_hashes(text), window) for text in texts]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            doc_ids = [doc for doc, f in zip(ids, found, strict=True) for _ in range(len(f[0]))]
            yield dict(zip(("doc_id", "anchor", "digest", "start", "n"), (doc_ids, *columns), strict=True))

    return map_texts(docs, "doc_id long, anchor long, digest long, start int, n int", work)


def shard_repeats(pdf: pd.DataFrame, window: int) -> Iterator[tuple[int, int]]:
    """The windows of one shard that stand earlier in it: (doc_id, start)."""
    pdf = pdf.sort_values(["doc_id", "start"])
    texts = [np.frombuffer(words, np.uint64) for words in pdf["words"]]
    sizes = np.array([len(t) for t in texts])
    # Number 0 ends each stretch; no pattern holds it.
    numbers = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
    ends = np.cumsum(sizes)
    text = np.insert(numbers, ends, 0)
    firsts = ends - sizes + np.arange(len(sizes))
    counts = sizes - window + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = firsts[row] + offset
    patterns = np.lib.stride_tricks.sliding_window_view(text, window)[places]
    again = FmIndex(text, window).first_places(patterns) < places
    return pdf["doc_id"].to_numpy()[row[again]], pdf["start"].to_numpy()[row[again]] + offset[again]


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows whose words also start earlier, as stretches: (doc_id, start, n), n windows from start on."""
    found = anchored(docs, window)
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = stored(found.join(shared, "anchor"), "shared-anchors")
    first = found.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"), F.count("*").alias("copies"))
    first = stored(first, "first-stretches")
    copies = found.join(first.where("copies > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
    copies = copies.where("doc_id <> first.doc_id or start <> first.start").select("doc_id", "start", "n")

    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    partial = stored(first.join(kinds, "anchor").select("anchor", "kinds", "first.*"), "partial-repeats")
    wanted = partial.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "kinds", "start", "n")).alias("wanted"))

    def cut(batches):
        for ids, texts, lists in batches:
            out = {name: [] for name in ("doc_id", "start", "anchor", "words")}
            for doc, text, wanted in zip(ids, texts, lists, strict=True):
                words = word_hashes(text)
                single = window_hashes(words, tuple(range(window))).view(np.int64)
                for w in wanted:
                    start, n = w["start"], w["n"]
                    alone = w["kinds"] > SHARED
                    out["doc_id"] += [doc] * (n if alone else 1)
                    out["start"] += range(start, start + n) if alone else [start]
                    out["anchor"] += single[start : start + n].tolist() if alone else [w["anchor"]]
                    out["words"] += [None] * n if alone else [words[start : start + n + window - 1].tobytes()]
            yield out

    pieces = map_texts(docs.join(wanted, "doc_id"), "doc_id long, start int, anchor long, words binary", cut, "wanted")
    pieces = stored(pieces, "partial-texts")
    shards = max(1, partial.count() // SHARD)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        doc_ids, starts = shard_repeats(pdf, window)
        return pd.DataFrame({"doc_id": doc_ids, "start": starts, "n": 1})

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    searched = pieces.where("words is not null").select("doc_id", "start", "words", shard)
    searched = searched.groupBy("shard").applyInPandas(search, "doc_id long, start int, n int")

    single = pieces.where("words is null").select("doc_id", "start", "anchor")
    earliest = single.groupBy("anchor").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = single.join(earliest.select("anchor", "first"), "anchor").where("doc_id <> first.doc_id or start <> first.start")
    return copies.union(searched).union(again.select("doc_id", "start", F.lit(1)))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts without the words that only repeat an earlier passage.

    Returns one row per row of `docs`: doc_id, n_words, n_removed and text (the
    words that stay, joined by one space). Texts of fewer words than a window
    stay as they are; null counts as empty. doc_id is expected to be unique and
    not null. Other columns are ignored.
    """
    found = repeated_windows(docs, window)
    # A document has at most as many entries as words.
    gone = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("gone"))

    def work(batches):
        for ids, texts, lists in batches:
            out = {"doc_id": ids, "n_words": [], "n_removed": [], "text": []}
            for text, gone in zip(texts, lists, strict=True):
                words = text.split()
                change = np.zeros(len(words) + 1, np.int64)
                for g in gone or ():
                    change[g["start"]] += 1
                    change[g["start"] + g["n"] + window - 1] -= 1
                stays = np.cumsum(change[:-1]) == 0
                kept = [words[i] for i in np.flatnonzero(stays)] if gone else words
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["text"].append(b" ".join(kept).decode("utf-8", "replace"))
            yield out

    return map_texts(docs.join(gone, "doc_id", "left"), "doc_id long, n_words long, n_removed long, text string", work, "gone")
