"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 19

# A table of byte kinds for ``Words``. Kind 0 separates words.
NON_WHITESPACE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


def map_texts(
    text: Column,
    function: Callable[[list[bytes]], pa.Array],
    returns: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column computed from blocks of whole texts in UTF-8, one value for each. A null text is passed as empty."""

    def by_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[block].to_pylist()) for block in blocks(texts, block_bytes)]
        )

    return F.arrow_udf(by_block, returns)(to_utf8(text))


def to_utf8(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of about ``block_bytes``, which bounds the working memory. Texts are never cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // block_bytes)) + 1).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


class WordSpans:
    """The words of some texts, as byte ranges of ``data``. A word is a run of bytes of the same kind, other than 0.

    The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], kinds: bytes = NON_WHITESPACE_TABLE):
        self.data = b" ".join([b"", *texts, b" " * 8])
        kind = np.frombuffer(self.data.translate(kinds), np.uint8)
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        opening = np.flatnonzero(kind[edges])
        self.starts = edges[opening]
        self.ends = edges[opening + 1]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, which are read eight at a time."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths)) + lengths.view(np.uint64)
        longer = np.flatnonzero(lengths > 8)
        limbs = (lengths[longer] - 1) // 8
        word = np.repeat(longer, limbs)
        skipped = 8 * concat_ranges(np.ones_like(limbs), limbs)
        later = self._load(self.starts[word] + skipped, lengths[word] - skipped)
        np.add.at(hashes, word, mix64(later + skipped.view(np.uint64) * GOLDEN))
        return mix64(hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text start."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def _load(self, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return eight_bytes[places] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = values ^ (values >> 30)
    values *= FIRST_MIXER
    values ^= values >> 27
    values *= SECOND_MIXER
    values ^= values >> 31
    return values


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive symbols, built by doubling the runs."""
    if len(symbols) < width:
        return symbols[:0]
    hashes, covered = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-covered] * pow(GOLDEN, covered, 1 << 64) + hashes[covered:]
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN + symbols[covered:]
            covered += 1
    return mix64(hashes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    before = offsets(lengths)
    return np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_numpy_rows(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a column of lists of numbers."""
    values = pc.list_flatten(lists).to_numpy()
    bounds = offsets(pc.list_value_length(lists).fill_null(0).to_numpy()).tolist()
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]
