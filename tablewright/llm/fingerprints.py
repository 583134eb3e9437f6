"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 35, 2019).

Standard MinHash treats a text as a set, so it is insensitive to repeated or reordered passages. Order MinHash
distinguishes repeated k-mers by occurrence number and keeps the selected k-mers in text order. The fraction of
matching signature values therefore decreases as edit distance increases.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.words import GOLDEN, map_texts, mix64, rolling_hashes

VALUE_BYTES = 4
LOW_32_BITS_MASK = (1 << 32) - 1
# Number of hash values per batch, sized to fit in the CPU cache.
MAX_BLOCK_CELLS = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``values`` hashes, each over the ``tuple_size`` min-hash k-mers of ``kmer`` code points."""

    kmer: int = 8
    tuple_size: int = 2
    values: int = 64
    seed: int = 1

    def fingerprint(self, text: Column) -> Column:
        """Return the binary signature of a text of any length. Identical texts get the same signature across tables.

        Null is treated as empty. A text shorter than ``kmer`` forms a single k-mer, and one with fewer than
        ``tuple_size`` k-mers uses all of them. Hash ties are broken by earliest position in the text.
        Ids, duplicate rows and other columns have no effect. Empty input produces empty output.
        """
        return map_texts(text, self._sign_block, "binary")

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two signatures as the fraction of matching values, or null if either is null."""
        positions = F.sequence(
            F.lit(1), F.lit(self.values * VALUE_BYTES), F.lit(VALUE_BYTES)
        )
        equal = F.transform(
            positions,
            lambda i: F.substring(left, i, VALUE_BYTES)
            == F.substring(right, i, VALUE_BYTES),
        )
        return (
            F.aggregate(
                equal, F.lit(0), lambda acc, is_equal: acc + is_equal.cast("int")
            )
            / self.values
        )

    def _sign_block(self, texts: list[bytes]) -> pa.Array:
        # Multiplying by an odd number permutes the 32-bit integers, so each factor gives a different k-mer ordering.
        factors = (
            mix64(
                np.arange(1, self.values + 1, dtype=np.uint64) * GOLDEN + self.seed
            ).astype(np.uint32)
            | 1
        )
        return pa.array(
            [
                self._sign(text.decode(errors="surrogateescape"), factors)
                for text in texts
            ],
            pa.binary(),
        )

    def _sign(self, text: str, factors: np.ndarray) -> bytes:
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = np.ones(max(len(code_points), self.kmer), np.uint64)
        symbols[: len(code_points)] = code_points + 2
        kmers = rolling_hashes(symbols, self.kmer)
        occurrence_hashes = _hash_kmer_occurrences(kmers)
        batch_size = max(MAX_BLOCK_CELLS // len(kmers), 1)
        permuted = (
            factors[i : i + batch_size, None] * occurrence_hashes
            for i in range(0, self.values, batch_size)
        )
        min_positions = list(map(self._minimal_places, permuted))
        signature = factors.astype(np.uint64)
        for positions in np.sort(np.concatenate(min_positions), axis=1).T:
            signature = mix64(signature + kmers[positions])
        return signature.astype("<u4").tobytes()

    def _minimal_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the ``tuple_size`` smallest hashes in each row."""
        rows = np.arange(len(hashes))
        positions = np.empty(
            (len(hashes), min(self.tuple_size, hashes.shape[1])), np.int64
        )
        for rank in range(positions.shape[1]):
            positions[:, rank] = min_positions = hashes.argmin(axis=1)
            hashes[rows, min_positions] = LOW_32_BITS_MASK
        return positions


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of previous occurrences in the text."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    position_bits = len(kmers).bit_length()
    sorted_keys = np.sort(kmers >> position_bits << position_bits | positions)
    kmer_ids = sorted_keys >> position_bits
    order = (sorted_keys & ((1 << position_bits) - 1)).view(np.int64)
    group_starts = positions.copy()
    group_starts[1:] *= kmer_ids[1:] != kmer_ids[:-1]
    occurrences = np.empty_like(kmers)
    occurrences[order] = positions - np.maximum.accumulate(group_starts)
    return mix64(kmers + occurrences).astype(np.uint32)
