"""How the word use of each source departs from its language and from other sources.

The vocabulary of a language, its terms that stand in enough documents, is a minimal
acyclic transducer: terms share beginnings and endings, and the numbers on the arcs of
a term's path add up to its place in byte order. All texts run through it for the
counts, the words of many texts in step, so that counts are kept by number, not by
term; equal values are ranked by these numbers, too.

A vocabulary of any size is cut into transducers of bounded size. Those that do not fit
together into a task's memory take one more pass over the texts each.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.text import CODES, POWERS, map_texts, mix, stored
from kestrel.operators.ordered import positions

#: A-Z in lower case; other characters up to 0x7F that are no letters end a term.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Terms of one transducer, and bytes of transducers that a task holds at once.
TERMS, HELD = 500_000, 128 << 20
#: Text that is taken at once, in bytes; counts that a task gathers before it hands them on.
PIECE, WAITING = 1 << 19, 400_000


class Transducer:
    """Numbers sorted terms from `first` on, and finds their numbers in texts."""

    def __init__(self, terms: Iterable[bytes], first: int = 0):
        self.first = first
        nodes: dict[tuple, int] = {}
        sizes: list[int] = []

        def finish(node: list) -> int:
            """The number of a node whose arcs are complete; equal nodes are one."""
            key = (node[0], *node[1])
            if key not in nodes:
                nodes[key] = len(sizes)
                sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
            return nodes[key]

        # Whether a term ends here, and arcs (byte, target), of the nodes along the latest term.
        path, last = [[False, []]], b""
        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(last, term, strict=False)) if a != b), min(len(last), len(term)))
            while len(path) > shared + 1:
                node = path.pop()
                path[-1][1].append((last[len(path) - 1], finish(node)))
            path += [[False, []] for _ in term[shared:]]
            path[-1][0], last = True, term
        while len(path) > 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(node)))
        self.start = finish(path[0])
        self.ends = np.zeros(len(sizes), bool)
        arcs = []
        for (ends, *out), number in nodes.items():
            self.ends[number], before = ends, int(ends)
            for byte, target in out:
                arcs.append((number << 8 | byte, target, before))
                before += sizes[target]
        # A last arc that no byte takes.
        self.arcs, self.targets, self.before = np.array([*sorted(arcs), (2**62, 0, 0)], np.int64).T.copy()

    def find(self, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms at these places are in the vocabulary, and their numbers."""
        at, state, number = np.arange(len(starts)), np.full(len(starts), self.start), np.full(len(starts), self.first)
        found, numbers, place = [at[:0]], [number[:0]], starts
        while len(at):
            ended = place == ends[at]
            accepted = ended & self.ends[state]
            found.append(at[accepted])
            numbers.append(number[accepted])
            on = ~ended
            at, state, number, place = at[on], state[on], number[on], place[on]
            wanted = state << 8 | folded[place]
            arc = np.searchsorted(self.arcs, wanted)
            on = self.arcs[arc] == wanted
            arc = arc[on]
            at, state, number, place = at[on], self.targets[arc], number[on] + self.before[arc], place[on] + 1
        return np.concatenate(found), np.concatenate(numbers)


def term_places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded text, and where its terms start and end."""
    folded = np.frombuffer(text.translate(FOLD), np.uint8)
    inside = np.zeros(len(folded) + 2, np.int8)
    inside[1:-1] = folded != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return folded, edges[::2], edges[1::2]


def distinct_terms(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, ...]:
    """The folded texts in one, start and end of one place of each distinct term; then owner, term and number of occurrences."""
    folded, starts, ends = term_places(b" ".join(parts))
    POWERS.reach(len(folded) + 1)
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(CODES[folded] * POWERS.up[: len(folded)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * POWERS.down[starts])
    _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
    of_part = np.diff(np.searchsorted(starts, np.cumsum([len(part) + 1 for part in parts])), prepend=0)
    pairs, counts = np.unique(np.repeat(owners, of_part) * max(len(first), 1) + term, return_counts=True)
    return folded, starts[first], ends[first], *np.divmod(pairs, max(len(first), 1)), counts


def document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents of its language each term stands: (lang, term, n)."""

    def rows(counts: dict[str, Counter]) -> dict:
        flat = [(lang, term, n) for lang, own in counts.items() for term, n in own.items()]
        return dict(zip(("lang", "term", "n"), zip(*flat, strict=True), strict=True)) if flat else {"lang": [], "term": [], "n": []}

    def add(own: Counter, parts: list[bytes]) -> None:
        folded, starts, ends, _, term, _ = distinct_terms(parts, range(len(parts)))
        letters = folded.tobytes()
        for start, end, n in zip(starts.tolist(), ends.tolist(), np.bincount(term).tolist(), strict=True):
            own[letters[start:end]] += n

    def work(batches):
        counts = defaultdict(Counter)
        for _, texts, langs in batches:
            waiting = defaultdict(list)
            for text, lang in zip(texts, langs, strict=True):
                if len(text) > PIECE:
                    counts[lang].update(set(text.translate(FOLD).split()))
                    continue
                waiting[lang].append(text)
                if sum(map(len, waiting[lang])) > PIECE:
                    add(counts[lang], waiting.pop(lang))
            for lang, parts in waiting.items():
                add(counts[lang], parts)
            if sum(map(len, counts.values())) > WAITING:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return map_texts(docs, "lang string, term binary, n long", work, "lang").groupBy("lang", "term").agg(F.sum("n").alias("n"))


def transducers(vocabulary: DataFrame) -> Iterator[dict[str, list[Transducer]]]:
    """Transducers of all languages, as many at a time as a task can hold; `vocabulary` has lang, term and number."""

    def build(terms: pa.Table) -> pa.Table:
        terms = terms.sort_by("number")
        built = Transducer(terms["term"].to_pylist(), terms["number"][0].as_py())
        return pa.table({"lang": terms["lang"][:1], "first": terms["number"][:1], "built": pa.array([pickle.dumps(built)], pa.binary())})

    parts = vocabulary.withColumn("part", F.floor(F.col("number") / TERMS)).groupBy("lang", "part")
    built = stored(parts.applyInArrow(build, "lang string, first long, built binary"), "transducers")
    # One row per transducer, so that one task can add up their sizes.
    held = F.sum(F.length("built").cast("long")).over(Window.orderBy("lang", "first"))
    built = stored(built.withColumn("load", F.floor(held / HELD)), "transducer-loads")
    for load in sorted(row.load for row in built.select("load").distinct().collect()):
        out = defaultdict(list)
        for row in built.where(F.col("load") == load).select("lang", "built").toLocalIterator():
            out[row.lang].append(pickle.loads(row.built))
        yield dict(out)


def term_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each kept term stands in the texts of each source: (lang, source, number, n)."""
    spark = docs.sparkSession

    def counted(sent) -> DataFrame:
        def rows(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate(keys), return_inverse=True)
            return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)

        def named(keys: np.ndarray, counts: np.ndarray, groups: dict) -> dict:
            names = np.array([*groups, ("", "")], object)[keys >> 40]
            return {"lang": names[:, 0], "source": names[:, 1], "number": keys & ((1 << 40) - 1), "n": counts}

        def portions(batches):
            """Texts of one language up to about a piece, each with its source."""
            for _, texts, langs, sources in batches:
                waiting = defaultdict(lambda: ([], []))
                for text, lang, source in zip(texts, langs, sources, strict=True):
                    start = 0
                    while lang in sent.value and start < len(text):
                        end = start + PIECE
                        while end < len(text) and FOLD[text[end]] != 32:
                            end += 1
                        parts, owners = waiting[lang]
                        parts.append(text[start:end])
                        owners.append((lang, source))
                        start = end
                        if sum(map(len, parts)) > PIECE:
                            yield lang, waiting.pop(lang)
                yield from waiting.items()

        def work(batches):
            groups, keys, counts = {}, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for lang, (parts, owners) in portions(batches):
                folded, starts, ends, owner, term, n = distinct_terms(parts, [groups.setdefault(o, len(groups)) for o in owners])
                for transducer in sent.value[lang]:
                    number = np.full(len(starts), -1)
                    at, found = transducer.find(folded, starts, ends)
                    number[at] = found
                    known = number[term] >= 0
                    keys.append(owner[known] << 40 | number[term[known]])
                    counts.append(n[known])
                if sum(map(len, keys)) > 4 * WAITING:
                    merged = rows(keys, counts)
                    if len(merged[0]) > WAITING:
                        yield named(*merged, groups)
                        groups, merged = {}, (np.zeros(0, np.int64), np.zeros(0, np.int64))
                    keys, counts = [merged[0]], [merged[1]]
            yield named(*rows(keys, counts), groups)

        return map_texts(docs, "lang string, source string, number long, n long", work, "lang", "source")

    out = spark.createDataFrame([], "lang string, source string, number long, n long")
    for held in transducers(vocabulary):
        out = out.union(counted(spark.sparkContext.broadcast(held)))
    return out.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))


def share(count: Column | str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, and one."""
    count = F.lit(count) if isinstance(count, int) else F.col(count)
    billions = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    whole = F.greatest(F.col(total) + 5 * F.col(terms), F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", billions, whole)


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Differences between the shares of two sources, in parts that add up: (lang, source, item, value).

    `shares` has the shares of terms that stand in a source, `groups` that of all others.
    A task holds one number for each two sources of a language.
    """
    named = defaultdict(list)
    for row in groups.select("lang", "source", "absent").orderBy("lang", "place").toLocalIterator():
        named[row.lang].append((row.source, row.absent))
    sent = shares.sparkSession.sparkContext.broadcast(dict(named))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            sizes = np.asarray(pc.list_value_length(batch["own"])).astype(np.int64)
            own, term = batch["own"].flatten(), np.repeat(np.arange(len(batch)), sizes)
            place, p = own.field("place").to_numpy(), own.field("p").to_numpy()
            for lang in set(langs):
                absent = np.array([x for _, x in sent.value[lang]])
                rows = np.flatnonzero(langs == lang)
                for start in range(0, len(rows), 1000):
                    some = rows[start : start + 1000]
                    table, here = np.tile(absent, (len(some), 1)), (term >= some[0]) & (term <= some[-1]) & (langs[term] == lang)
                    table[np.searchsorted(some, term[here]), place[here]] = p[here]
                    total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                    for i, column in enumerate(table.T):
                        total[i] += np.abs(table - column[:, None]).sum(axis=0)
        for lang, total in sums.items():
            names = np.array([name for name, _ in sent.value[lang]], object)
            for i, name in enumerate(names):
                others = np.arange(len(names)) != i
                n = int(others.sum())
                yield pa.RecordBatch.from_pydict({"lang": [lang] * n, "source": [name] * n, "item": names[others], "value": total[i, others]})

    terms = shares.groupBy("lang", "number").agg(F.collect_list(F.struct("place", "p")).alias("own")).select("lang", "own")
    none = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    return terms.mapInArrow(work, "lang string, source string, item string, value long").union(none.withColumn("value", F.lit(0).cast("long")))


def source_divergence(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the word use of every source with the other sources of its language and with the language.

    A term is a run of letters or of characters beyond 0x7F, A-Z in lower case; a
    language keeps those in at least `least_documents` of its documents. A term's
    share in a group is 1 + 1,000,000,000 * (count + 5) / (all + 5 * terms), rounded
    down, over kept terms. Returns (lang, source, part, item, value, rank):

    * part ``pair``: for each other source `item`, the shares' differences, added up;
    * part ``term``: the `top_terms` kept terms whose share in the source exceeds that in
      the language most, and by how much.

    Ranks start at 1 for the largest value of a source and part; ties are in byte order.
    A null text, lang or source counts as empty. Sources without terms are compared, too;
    a language without kept terms has differences of 0. Other columns are ignored.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    docs = docs.select("doc_id", "text", empty("lang"), empty("source"))
    kept = document_counts(docs).where(F.col("n") >= least_documents).select("lang", "term")
    vocabulary = stored(positions(kept, ["lang"], "term", [], name="number"), "vocabulary")
    counts = stored(term_counts(docs, vocabulary), "term-counts")

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left")
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.na.fill(0, ["terms", "total"]).withColumn("absent", share(0, "total", "terms"))
    groups = groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = stored(groups, "groups")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "number", "place", share("n", "total", "terms").alias("p"))
    shares = stored(shares, "shares")

    whole = counts.groupBy("lang", "number").agg(F.sum("n").alias("n"))
    whole = whole.join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
    whole = whole.select("lang", "number", share("n", "total", "terms").alias("q"))
    order = lambda tie: Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    more = shares.join(whole, ["lang", "number"]).where("p > q").select("lang", "source", "number", (F.col("p") - F.col("q")).alias("value"))
    more = more.withColumn("rank", F.row_number().over(order("number"))).where(F.col("rank") <= top_terms)
    more = more.join(vocabulary, ["lang", "number"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")

    apart = stored(source_distances(shares, groups).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-pairs")
    apart = apart.withColumn("rank", F.row_number().over(order("item")))
    return apart.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(more)
