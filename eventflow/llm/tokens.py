"""Words of many texts at once, found and hashed on the raw UTF-8 bytes of an Arrow column.

Texts are handled in chunks of about ``CHUNK_BYTES``, so memory does not grow
with the number of rows in a batch (which Spark itself bounds by size); one
longer text forms a chunk of its own.
Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2_000_000

_bytes = np.arange(256)
# Everything but the space and the control characters 9 to 13.
NOT_SPACE = ~((_bytes == 0x20) | ((_bytes >= 9) & (_bytes <= 13)))
# ASCII letters and digits, and every byte of a non-ASCII character.
LETTER_OR_DIGIT = np.array([chr(b).isalnum() or b >= 0x80 for b in _bytes])
_folded = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
_codes = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEQUENCE_STEP = 0xD1342543DE82EF95


@dataclass
class Words:
    """Words of a chunk: byte ``start`` and ``end``, the text (``row``) and a 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@dataclass
class Texts:
    """Some texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes().decode("utf-8", "replace")

    def words(self, word_byte: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Words:
        return split_words(self.data, self.offsets, word_byte, fold_case)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray, fold_case: bool) -> Words:
    """Maximal runs of ``word_byte`` bytes inside each text; ``fold_case`` hashes A-Z as a-z."""
    inside = word_byte[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])  # where one text ends and the next begins
    opens[edges], closes[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if not len(start):
        return Words(start, end, row, np.zeros(0, np.uint64), first)
    size = end - start
    begin = np.cumsum(size) - size
    codes = _codes[_folded] if fold_case else _codes
    place = np.arange(int(size.sum())) - np.repeat(begin, size)
    powers = np.full(int(size.max()), _STEP)
    powers[0] = 1
    hashes = np.add.reduceat(codes[data[inside]] * np.multiply.accumulate(powers)[place], begin)
    return Words(start, end, row, mix(hashes + size.astype(np.uint64)), first)


def sequence_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive values, by doubling the length of hashed blocks."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, shift = np.zeros(n, np.uint64), 0, 1
    block, size, step = hashes, 1, _SEQUENCE_STEP
    while True:
        if k & size:
            total += np.uint64(shift) * block[done:done + n]
            shift, done = shift * step % 2**64, done + size
        if done == k:
            return mix(total)
        block = block[:-size] + np.uint64(step) * block[size:]
        size, step = 2 * size, step * step % 2**64


def windows_inside(words: Words, k: int) -> np.ndarray:
    """Whether the ``k`` words from each possible start belong to one text."""
    return words.row[:max(0, len(words.row) - k + 1)] == words.row[k - 1:]


def marks_to_cover(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the runs ``starts`` .. ``starts + lengths``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Chunks of a string column, each with the row it starts at; null texts are empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1)
        yield at, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def map_texts(df: DataFrame, keys: list[str], work: Callable[[Texts], dict], schema: str,
              text: str = "text") -> DataFrame:
    """Apply ``work`` to the texts of ``df``; it returns columns with one value for each text.

    The result has the ``keys`` columns of ``df``, then those of ``schema``.
    """
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    whole = ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), schema])

    def run(batches):
        for batch in batches:
            for at, texts in texts_of(batch.column(len(keys))):
                made = work(texts)
                own = [batch.column(i).slice(at, len(texts)) for i in range(len(keys))]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(v) for v in made.values())],
                                                 names=[*keys, *made])

    return df.select(*keys, text).mapInArrow(run, whole)


def edit_texts(df: DataFrame, work: Callable[[Texts], list[str | None]], text: str = "text",
               size: str = "n_chars") -> DataFrame:
    """Replace each text by what ``work`` returns for it, and drop the rows for which that is None.

    All other columns pass through unchanged, but ``size``, if there, becomes the new text's length.
    """
    names = df.columns
    at_text, at_size = names.index(text), names.index(size) if size in names else None

    def run(batches):
        for batch in batches:
            for at, texts in texts_of(batch.column(at_text)):
                new = pa.array(work(texts), batch.column(at_text).type)
                columns = [c.slice(at, len(texts)) for c in batch.columns]
                columns[at_text] = new
                if at_size is not None:
                    columns[at_size] = pc.utf8_length(new).cast(columns[at_size].type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(new.is_valid())

    return df.mapInArrow(run, df.schema)
