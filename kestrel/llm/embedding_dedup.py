"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

* On a bounded sample, rotations are learnt that turn vectors into balanced binary
  codes: each bit is the side of a plane, and the rotation moves the planes away from
  the vectors. The code is cut into parts, and each part is a hash table.
* The bits of a part whose planes are nearest to a vector are left open, so that it
  stands in the buckets of all their values. Rotations are added until enough pairs
  right at the threshold, made from the sample, share a bucket.
* Two vectors may meet in many buckets; one of them, which both codes tell, is theirs.
  First the codes alone are compared there, and only members with a similar code get
  their vectors, which decide by cosine. What leaves a bucket is one row for each
  member, not for each pair.
* Equal vectors count as one. A crowded bucket is cut into blocks, and each two blocks
  are compared by themselves. The comparisons in a dense group of different vectors
  still grow with the square of its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.text import stored

#: Vectors that the rotations are learnt from, at most.
SAMPLE = 10_000
#: Share of pairs right at the threshold that have to share a bucket, and rotations at most.
RECALL, ROTATIONS = 0.98, 16
CODE_BITS = 64
#: Bits of a part at least, and open ones among them.
PART_BITS, OPEN_BITS = 16, 3
#: Members of a block.
BLOCK = 1024


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and all as rows of doubles, filled up with zeros.

    Each row is scaled by a power of two, which changes no cosine and keeps squares in range.
    """
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0)).astype(np.int64)
    values = np.asarray(pc.fill_null(pc.cast(column.flatten(), pa.float64()), math.nan))
    rows = np.zeros((len(column), width))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(column)), sizes), np.arange(len(values)) - starts] = values
    usable = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    rows[~usable] = 0
    return usable, np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def rotation(centred: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Iterative quantisation: main axes, turned until the vectors lie near the corners of a cube."""
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(30):
        u, _, v = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    return axes @ turn


class HammingTables:
    """Codes of vectors, and the buckets in which they stand."""

    def __init__(self, sample: np.ndarray, similarity: float, rows: int):
        """Learn from `sample` for a table of `rows` vectors, whose number widens the parts."""
        sample = unit(sample)
        self.bits = min(CODE_BITS, sample.shape[1])
        self.part_bits = min(self.bits, max(PART_BITS, math.ceil(math.log2(rows + 1)) - 4))
        self.parts, self.open_bits = self.bits // self.part_bits, min(OPEN_BITS, self.part_bits - 1)
        self.mean, self.turns = sample.mean(axis=0), []
        aside = np.random.default_rng(5).normal(size=sample.shape)
        aside = unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample)
        near, found = similarity * sample + math.sqrt(max(0, 1 - similarity**2)) * aside, 0.0
        while found < RECALL and len(self.turns) < ROTATIONS:
            self.turns.append(rotation(sample - self.mean, self.bits, len(self.turns)))
            a, b = self.codes(sample), self.codes(near)
            found = (self.home(a, b) >= 0).mean()
        #: Bits in which such pairs differ at most.
        self.most = int(self.differing(a, b).max())

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """For each unit vector and rotation, the code and a mask of its open bits."""
        places = np.uint64(1) << np.arange(self.bits, dtype=np.uint64)
        out = np.zeros((len(rows), len(self.turns), 2), np.uint64)
        for i, turn in enumerate(self.turns):
            sides = (rows - self.mean) @ turn
            out[:, i, 0] = (sides >= 0) @ places
            for part in range(self.parts):
                own = slice(part * self.part_bits, (part + 1) * self.part_bits)
                nearest = np.argsort(np.abs(sides[:, own]), axis=1)[:, : self.open_bits]
                out[:, i, 1] |= places[own][nearest].sum(axis=1, dtype=np.uint64)
        return out

    def tables(self) -> Iterator[tuple[int, int, np.uint64, np.uint64]]:
        """Number, rotation, first bit and mask of each hash table."""
        for i in range(len(self.turns)):
            for part in range(self.parts):
                shift = part * self.part_bits
                yield i * self.parts + part, i, np.uint64(shift), np.uint64((1 << self.part_bits) - 1 << shift)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """All buckets of each vector."""
        out = []
        for number, i, shift, mask in self.tables():
            open_ = codes[:, i, 1] & mask
            keys = [codes[:, i, 0] & mask & ~open_]
            for _ in range(self.open_bits):
                lowest = open_ & (~open_ + np.uint64(1))
                open_ = open_ ^ lowest
                keys += [key | lowest for key in keys]
            out += [(key >> shift).astype(np.int64) | (number << self.part_bits) for key in keys]
        return np.stack(out, axis=1)

    def home(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The bucket in which each pair counts: one of the first table in which it meets; -1 if it never does."""
        home = np.full(len(a), -1)
        for number, i, shift, mask in reversed(list(self.tables())):
            (code, open_), (other, other_open) = a[:, i].T, b[:, i].T
            meet = (code ^ other) & ~(open_ | other_open) & mask == 0
            key = ((code & ~open_ | other & ~other_open) & mask) >> shift
            home = np.where(meet, key.astype(np.int64) | (number << self.part_bits), home)
        return home

    def differing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a[:, :, 0] ^ b[:, :, 0]).sum(axis=1)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by cell, in portions that break no cell, with the number of each row's cell."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])]).combine_chunks()
        cells = cell_numbers(rest)
        done = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if done:
            yield rest.slice(0, done), cells[:done]
            rest = rest.slice(done)
    if rest is not None and rest.num_rows:
        yield rest, cell_numbers(rest)


def cell_numbers(rows: pa.Table) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in ("bucket", "low", "high")])
    return np.cumsum(np.append(0, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if rows.num_rows else np.zeros(0, int)


def pairs_to_compare(rows: pa.Table, cells: np.ndarray, tables: HammingTables, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that count in their cell and have similar codes."""
    bucket, block = rows["bucket"].to_numpy(), rows["block"].to_numpy()
    within = rows["low"].to_numpy() == rows["high"].to_numpy()
    first, apart = np.arange(len(cells)), 1
    while len(first := first[: np.searchsorted(first, len(cells) - apart)]):
        first = first[cells[first] == cells[first + apart]]
        a = first[within[first] | (block[first] != block[first + apart])]
        a = a[tables.differing(codes[a], codes[a + apart]) <= tables.most]
        a = a[tables.home(codes[a], codes[a + apart]) == bucket[a]]
        if len(a):
            yield a, a + apart
        apart += 1


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first member of each one's component."""
    roots = np.arange(n)
    while True:
        least, new = np.minimum(roots[a], roots[b]), roots.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def near_embeddings(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Link vectors whose cosine reaches `similarity`, and group them by their links.

    `vectors` has vec_id and embedding (array of numbers); other columns are ignored.
    Returns one row per row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable over links, itself included) and kept (whether it is that
    one). Vectors that are null, empty or zero, or hold a null or a number that is not
    finite, have no links. Shorter vectors count as filled up with zeros. No link is
    below the threshold; of pairs right at it about 2% are missed, and hardly any above.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    width = max(width, 1)
    drawn = vectors.where("size(embedding) > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    usable, sample = matrix(drawn["embedding"].combine_chunks(), width) if drawn.num_rows else (np.zeros(0, bool), np.zeros((0, width)))
    if not usable.any():
        usable, sample = np.ones(1, bool), np.ones((1, width))
    sent = spark.sparkContext.broadcast(HammingTables(sample[usable], similarity, rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, values = matrix(batch["embedding"], width)
            codes = sent.value.codes(unit(values))
            digests = [xxhash.xxh3_128_digest((row + 0.0).tobytes()) if ok else None for ok, row in zip(usable, values, strict=True)]
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "digest": pa.array(digests, pa.binary()), "code": pa.array([row.tobytes() for row in codes], pa.binary())})

    def codes_in(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(rows.num_rows, -1, 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                buckets = sent.value.buckets(codes_in(part))
                again = pa.array(np.repeat(np.arange(len(part)), buckets.shape[1]))
                yield pa.RecordBatch.from_arrays([*(column.take(again) for column in part.columns), pa.array(buckets.ravel())], [*part.schema.names, "bucket"])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in whole_cells(batches):
            met = np.zeros(len(cells), bool)
            for a, b in pairs_to_compare(rows, cells, sent.value, codes_in(rows)):
                met[a] = met[b] = True
            yield from rows.filter(pa.array(met)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in whole_cells(batches):
            _, values = matrix(rows["embedding"].combine_chunks(), width)
            norms, ids, copies = np.linalg.norm(values, axis=1), rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
            links, linked = np.zeros(len(ids), np.int64), [(np.zeros(0, int), np.zeros(0, int))]
            for a, b in pairs_to_compare(rows, cells, sent.value, codes_in(rows)):
                close = np.einsum("ij,ij->i", values[a], values[b]) / (norms[a] * norms[b]) >= similarity
                a, b = a[close], b[close]
                links[a] += copies[b]
                links[b] += copies[a]
                linked.append((a, b))
            roots = roots_of(len(ids), *map(np.concatenate, zip(*linked, strict=True)))
            some = links > 0
            yield pa.RecordBatch.from_pydict({"vec_id": ids[some], "links": links[some], "root": ids[roots][some]})

    coded = stored(vectors.mapInArrow(encode, "vec_id long, digest binary, code binary"), "codes")
    leaders = coded.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies"))
    leaders = stored(leaders, "leaders")
    distinct = coded.join(leaders.select(F.col("leader").alias("vec_id"), "copies"), "vec_id").select("vec_id", "copies", "code")
    members = distinct.mapInArrow(place, "vec_id long, copies long, code binary, bucket long")
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    members = members.join(blocks.drop("n"), "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = ["bucket", "low", "high"]
    members = members.select("vec_id", "copies", "code", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    in_cells = lambda df: df.repartition(*cell).sortWithinPartitions(*cell)
    similar = stored(in_cells(members).mapInArrow(screen, members.schema), "similar-codes")
    compared = in_cells(similar.join(vectors, "vec_id")).mapInArrow(compare, "vec_id long, links long, root long")
    compared = stored(compared, "embedding-links")

    roots = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "vec_id"), "vec_id")
    leaders = leaders.join(links.withColumnRenamed("vec_id", "leader"), "leader", "left")
    found = coded.select("vec_id", "digest").join(leaders, "digest", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "leader", "vec_id").alias("component_id"),
    )
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
