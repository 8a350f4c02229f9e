"""Log-probabilities of texts under a smoothed n-gram model, walked as a weighted automaton.

Every word, pair and triple of words of the training texts counts. A state is the history
of a text's last words, as far as the training texts know it; each n-gram is an arc from
its history, and a failure arc leads from a history to the one without its first word. A
text is walked once from left to right, with a state and the sum of the weights.

The automaton grows with the corpus and is never in one place. Texts are dealt into chunks.
Each chunk sends the hashes of its distinct n-grams, sorted and packed to three or four
bytes each, to where all chunks' counts of a range of hashes are added up, and
gets the totals back in the same order. With them it has all the arcs that its texts can take.

The weights smooth each history with the shorter one as prior: after a history seen n
times, a word seen c times there has the chance (c + PRIOR * shorter) / (n + PRIOR).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import POWERS, mix, stored, word_hashes

#: What a shorter history weighs, in occurrences.
PRIOR = 3.0
#: The end of a text, as the hash of a word.
END = np.uint64(1)
#: Text in a chunk, and text whose n-grams make one range of hashes, in bytes.
CHUNK, RANGE = 8 << 20, 4 << 20
#: Bits of an n-gram's hash beyond those that number all bytes of text: one in some hundred thousand unseen ones passes for another.
SPARE_BITS = 18
WORDS, LONGER = 0, 1


def pack(numbers: np.ndarray) -> bytes:
    """Numbers by place value of their bytes, so that high bytes compress to nothing."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


class Chunk:
    """The tokens of some texts, and their distinct n-grams in order of their hashes."""

    def __init__(self, texts: list[bytes], bits: int):
        tokens = [np.append(word_hashes(text, lower=True), END) for text in texts]
        self.sizes = np.array([len(t) for t in tokens])
        word, base = np.concatenate(tokens), np.uint64(POWERS.base)
        #: Place of each token in its text.
        self.place = np.arange(len(word)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        longer = np.zeros((2, len(word)), np.uint64)
        longer[0, 1:] = word[:-1] * base + word[1:]
        longer[1, 2:] = longer[0, 1:-1] * base + word[2:]
        # Zero stands for the n-grams that would start before the text.
        longer = np.where(self.place >= [[1], [2]], mix(longer) >> np.uint64(64 - bits), np.uint64(0))
        self.distinct, self.which = zip(*(np.unique(x, return_inverse=True) for x in (word, longer.ravel())), strict=True)

    def counts(self, training: np.ndarray) -> list[np.ndarray]:
        """How often each distinct n-gram stands in the texts that are learnt from."""
        weights = np.repeat(training, self.sizes).astype(float)
        return [np.bincount(which, np.tile(weights, len(which) // len(weights)), len(own)).astype(np.uint32) for own, which in zip(self.distinct, self.which, strict=True)]

    def totals(self, totals: list[np.ndarray]) -> np.ndarray:
        """How often each token's word, pair and triple stand in all training texts; three rows."""
        word, longer = (t[which].astype(float) for t, which in zip(totals, self.which, strict=True))
        return np.stack([word, *(longer.reshape(2, -1) * (self.place >= [[1], [2]]))])


def walk(arcs: np.ndarray, weights: np.ndarray, failures: np.ndarray) -> float:
    """The sum of weights along a text; a state is the number of words of history that are known.

    For each token: how many of its word, pair and triple have an arc, the weights of
    these, and what it costs to give up a history of one and of two words.
    """
    state, total = 0, 0.0
    for known, word, pair, triple, fail_one, fail_two in zip(arcs.tolist(), *weights.tolist(), *failures.tolist(), strict=True):
        if state == 2:
            if known == 3:
                total += triple
                continue
            total, state = total + fail_two, 1
        if state == 1:
            if known >= 2:
                total, state = total + pair, 2
                continue
            total += fail_one
        total, state = total + word, min(known, 1)
    return total


def text_scores(chunk: Chunk, totals: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Known tokens, score word by word, and score of the automaton for each text."""
    once, pair, triple = totals
    # Counts of the history: the word before a token, and the pair before it.
    before = np.zeros((2, len(once)))
    before[0, 1:], before[1, 1:] = once[:-1], pair[:-1]
    before *= chunk.place >= [[1], [2]]
    chance = (once + 1) / (tokens + words + 1)
    weights = [chance]
    for count, history in zip((pair, triple), before, strict=True):
        weights.append((count + PRIOR * weights[-1]) / (history + PRIOR))
    weights, failures = np.log10(weights), np.log10(PRIOR / (before + PRIOR))
    # An n-gram has an arc if its shorter endings have theirs.
    arcs = np.cumprod(totals > 0, axis=0).sum(axis=0)
    ends = np.cumsum(chunk.sizes)
    starts = ends - chunk.sizes
    scores = [walk(arcs[a:b], weights[:, a:b], failures[:, a:b]) for a, b in zip(starts, ends, strict=True)]
    return np.add.reduceat((once > 0).astype(np.int64), starts), np.add.reduceat(weights[0], starts), scores


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text with a model of those for which `training` holds.

    A-Z are lower-cased; a text's tokens are its words and one end. Returns one
    row per row of `docs`: doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability if each token counts for itself, one
    added to each count) and score (that of the automaton). Null counts as empty, which
    has only its end. Other columns are ignored. Without training texts every token has
    the probability one.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = docs.agg(F.coalesce(F.sum(F.length("text").cast("long")), F.lit(0))).first()[0]
    bits = min(64, size.bit_length() + SPARE_BITS)
    range_bits = max(0, math.ceil(math.log2((size + 1) / RANGE)))
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(size // CHUNK + 1)))
    widths = {WORDS: 64, LONGER: bits}

    def count(table: pa.Table) -> pa.Table:
        chunk = Chunk(table["text"].to_pylist(), bits)
        rows = []
        for (kind, width), own, counts in zip(widths.items(), chunk.distinct, chunk.counts(np.asarray(table["training"])), strict=True):
            ranges = own >> np.uint64(width - range_bits) if range_bits else np.zeros(len(own), np.uint64)
            starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
            for start, end in zip(starts, np.append(starts[1:], len(own)), strict=True):
                gaps = np.diff(own[start:end], prepend=np.uint64(0))
                rows.append((table["chunk"][0].as_py(), kind, int(ranges[start]), end - start, pack(gaps), pack(counts[start:end])))
        return pa.table(dict(zip(("chunk", "kind", "range", "n", "ngrams", "counts"), map(list, zip(*rows, strict=True)), strict=True)))

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        ngrams = np.concatenate([np.cumsum(unpack(x, n, np.uint64)) for x, n in zip(table["ngrams"].to_pylist(), sizes, strict=True)])
        counts = np.concatenate([unpack(x, n, np.uint32) for x, n in zip(table["counts"].to_pylist(), sizes, strict=True)])
        distinct, which = np.unique(ngrams, return_inverse=True)
        totals = np.bincount(which, counts, len(distinct)).astype(np.uint64)
        back = [pack(part) for part in np.split(totals[which], np.cumsum(sizes)[:-1])]
        # The sums of a range stand in its first row.
        sums = {name: [int(value), *[0] * (len(sizes) - 1)] for name, value in (("words", (totals > 0).sum()), ("tokens", totals.sum()))}
        return table.select(["chunk", "kind", "range", "n"]).append_column("totals", pa.array(back, pa.binary())) \
            .append_column("words", pa.array(sums["words"])).append_column("tokens", pa.array(sums["tokens"]))

    counted = docs.groupBy("chunk").applyInArrow(count, "chunk long, kind long, range long, n long, ngrams binary, counts binary")
    totals = counted.groupBy("kind", "range").applyInArrow(add_up, "chunk long, kind long, range long, n long, totals binary, words long, tokens long")
    totals = stored(totals, "ngram-totals")
    words, tokens = totals.where(F.col("kind") == WORDS).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "tokens"))).first()

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        chunk, known = Chunk(table["text"].to_pylist(), bits), {WORDS: [], LONGER: []}
        for row in totals.sort_by([("kind", "ascending"), ("range", "ascending")]).to_pylist():
            known[row["kind"]].append(unpack(row["totals"], row["n"], np.uint64))
        n_known, base, scores = text_scores(chunk, chunk.totals([np.concatenate(x) for x in known.values()]), tokens, words)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": chunk.sizes, "n_known": n_known, "base_score": base, "score": scores})

    scored = docs.groupBy("chunk").cogroup(totals.select("chunk", "kind", "range", "n", "totals").groupBy("chunk"))
    scored = scored.applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
