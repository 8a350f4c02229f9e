"""Words and documents as the text operators read them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split()`` cuts UTF-8 at exactly these,
and ``bytes.lower()`` lowers A-Z only, so texts travel to Python as bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that a Python worker reads and returns at once.
ROWS = 500


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers_of(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Powers:
    """Powers of an odd number and of its inverse, modulo 2^64, as far as they have been needed."""

    base = 0x9E3779B97F4A7C15

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            self.up, self.down = (powers_of(b, n) for b in (self.base, pow(self.base, -1, 2**64)))


POWERS = Powers()
#: A random number for each byte; the second table reads A-Z as a-z.
CODES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
LOWER_CODES = CODES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
LETTER = np.array([not bytes([b]).isspace() for b in range(256)])
#: Bytes that are hashed together; a longer text is cut between words.
PIECE = 1 << 20


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, all words of a text at once."""
    if len(text) > PIECE:
        cut = next((i for i in range(PIECE, len(text)) if not LETTER[text[i]]), len(text))
        if cut < len(text):
            parts = [word_hashes(text[:cut], lower)]
            while cut < len(text):
                end = next((i for i in range(cut + PIECE, len(text)) if not LETTER[text[i]]), len(text))
                parts.append(word_hashes(text[cut:end], lower))
                cut = end
            return np.concatenate(parts)
    letters = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = LETTER[letters]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    POWERS.reach(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((LOWER_CODES if lower else CODES)[letters] * POWERS.up[: len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * POWERS.down[starts])


def window_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash for each start position, over the words at `offsets` from it, in order."""
    n = len(hashes) - offsets[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for offset in offsets:
        total = total * np.uint64(POWERS.base) + hashes[offset : offset + n]
    return mix(total)


def lower_latin(text: Column) -> Column:
    """A-Z in lower case; unlike lower(), its cost follows the length of a long text."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def held_out(doc_id: Column | str, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def map_texts(
    docs: DataFrame, schema: str, work: Callable[[Iterator[tuple[list, list[bytes]]]], Iterator[dict]], *extra: str
) -> DataFrame:
    """Run `work` over the documents of each partition, batch by batch.

    `work` gets pairs of (ids, texts as UTF-8; null counts as empty), and yields
    columns by name. `extra` names further columns, which come after the texts.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS))
        rows = (tuple(column.to_pylist() for column in part.columns) for part in slices)
        for columns in work(rows):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", text.alias("text"), *extra).mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once into the shared checkpoint folder and read it back."""
    from kestrel.session import work_dir

    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
