"""Byte pair encoding (BPE) and decoding using contiguous rank arrays.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit integers. Training code
memory-maps this format, and Spark can slice, concatenate and checksum it without unpacking.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.pretokenizer import (
    PATTERN_WITH_SPACES,
    PATTERN_WITHOUT_SPACES,
    get_bytes_and_offsets,
    split_words,
)
from tablewright.llm.words import map_texts, offsets, concat_ranges

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
NO_MERGE = np.iinfo(np.uint32).max

SHORT_WORD_BYTES = 256
# Merges run once per distinct word in a block, so larger blocks than the default are more efficient.
ENCODING_BLOCK_BYTES = 4 << 20
# Code points below this one do not combine with adjacent characters under Unicode normalization.
FIRST_COMBINING_MARK = 0x300


def token_count(token_ids: Column) -> Column:
    return (F.octet_length(token_ids) / ID_BYTES).cast("bigint")


class BpeTokenizer:
    """BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's token ids and decoded text.

    Supports byte-level vocabularies and those that use an end-of-word suffix and drop whitespace. The file's
    truncation, padding and post-processing settings are ignored. Only the driver needs access to the file.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        self._pattern = _get_split_pattern(spec)
        self._merges = MergeTable(spec["model"])
        self._special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self._normalizer = (
            tokenizers.Tokenizer.from_str(content).normalizer
            if spec["normalizer"]
            else None
        )
        self._spellings = _spellings(spec)
        self._joiner = b"" if spec["decoder"] else b" "

    def encode(self, text: Column) -> Column:
        """Encode text of any length as packed token ids. Null or empty text produces no tokens.

        Special tokens in the text map to their ids. Invalid UTF-8 bytes are treated as replacement characters.
        The result depends only on the row's text, not its id or other columns. Empty input produces empty output.
        """
        return map_texts(
            F.make_valid_utf8(text), self.encode_block, "binary", ENCODING_BLOCK_BYTES
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids, keeping special tokens and skipping unknown ids. Null decodes to an empty string."""
        return map_texts(token_ids, self.decode_block, "string")

    def encode_block(self, texts: Sequence[bytes]) -> pa.Array:
        # The split leaves regular text spans at even indices and special tokens at odd indices.
        documents = [self._special.split(text) for text in texts]
        spans = pa.array(
            [span for parts in documents for span in parts[::2]], pa.binary()
        ).view(pa.string())
        encoded = (
            self._encode_words(spans)
            if self._pattern == PATTERN_WITH_SPACES
            else self._encode_chunks(spans)
        )
        ids = encoded.values.to_numpy().astype(ID_TYPE, copy=False)
        bounds = encoded.offsets.to_numpy()
        packed = (ids[start:end].tobytes() for start, end in zip(bounds, bounds[1:]))
        for parts in documents:
            parts[::2] = [next(packed) for _ in parts[::2]]
            parts[1::2] = [
                self._special_ids[token].to_bytes(ID_BYTES, "little")
                for token in parts[1::2]
            ]
        return pa.array([b"".join(parts) for parts in documents], pa.binary())

    def decode_block(self, token_ids: Sequence[bytes]) -> pa.Array:
        ids = np.frombuffer(b"".join(token_ids), ID_TYPE)
        bounds = offsets([len(packed) // ID_BYTES for packed in token_ids])
        unknown_indices = np.flatnonzero(ids >= len(self._spellings))
        tokens = self._spellings.take(np.delete(ids, unknown_indices))
        tokens_by_text = pa.ListArray.from_arrays(
            bounds - np.searchsorted(unknown_indices, bounds), tokens
        )
        texts = pc.binary_join(tokens_by_text, self._joiner)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunks(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts for a vocabulary that drops whitespace, normalizing and splitting each distinct chunk once."""
        chunks = pc.ascii_split_whitespace(texts)
        distinct = chunks.values.dictionary_encode()
        encoded = self._encode_words(self._normalize(distinct.dictionary))
        return _concat_list_groups(encoded.take(distinct.indices), chunks.offsets)

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts, self._pattern)
        distinct = words.values.dictionary_encode()
        return _concat_list_groups(
            self._merges.apply(distinct.dictionary).take(distinct.indices),
            words.offsets,
        )

    def _normalize(self, chunks: pa.Array) -> pa.Array:
        if self._normalizer is None:
            return chunks
        normalize = self._normalizer.normalize_str
        stable_chars = "".join(
            rf"\x{{{n:x}}}"
            for n in range(FIRST_COMBINING_MARK)
            if normalize(chr(n)) == chr(n)
        )
        needs_normalization = pc.match_substring_regex(chunks, f"[^{stable_chars}]")
        normalized = [
            normalize(chunk)
            for chunk in chunks.filter(needs_normalization).to_numpy(
                zero_copy_only=False
            )
        ]
        return pc.replace_with_mask(
            chunks, needs_normalization, pa.array(normalized, pa.string())
        )


class MergeTable:
    """Stores a vocabulary's ranked BPE merges and applies them to words."""

    def __init__(self, model: Mapping):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner_ids = np.array(
            [vocabulary[char] for char in _bytes_to_unicode()], np.uint32
        )
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in _bytes_to_unicode()], np.uint32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.uint32
        )

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges and return the token ids of each word.

        Each short word is stored as a row of tokens and a row of merge ranks, one for the boundary after each token.
        An iteration merges the leftmost pair with the lowest rank and updates the ranks on both sides. Words with the
        same token count are processed as a batch, then combined with the words that started one token shorter.
        """
        data, bounds = get_bytes_and_offsets(words)
        starts = bounds[:-1]
        last_indices = bounds[1:] - 1
        lengths = np.diff(bounds)
        ids = self._inner_ids[data]
        counts = lengths.copy()
        ids[last_indices] = self._final_ids[data[last_indices]]
        initial_ranks = self._ranks(ids, np.roll(ids, -1))
        initial_ranks[last_indices] = NO_MERGE

        n_cols = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        batch = np.empty(0, np.int64)
        tokens = np.empty((0, n_cols), np.uint32)
        ranks = np.empty((0, n_cols), np.uint32)
        for width in range(n_cols, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            indices = starts[new_words, None] + columns
            batch = np.concatenate([batch, new_words])
            tokens = np.vstack([tokens, ids[indices]])
            ranks = np.vstack([ranks, initial_ranks[indices]])

            boundary = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(batch)), boundary]
            can_merge = min_ranks != NO_MERGE
            finished = batch[~can_merge]
            ids[starts[finished, None] + columns], counts[finished] = (
                tokens[~can_merge],
                width,
            )
            batch = batch[can_merge]
            tokens, ranks = self._delete_boundaries(
                tokens[can_merge], ranks[can_merge], boundary[can_merge]
            )

        for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            indices = slice(starts[word_index], last_indices[word_index] + 1)
            merged = self._merge_long(ids[indices].copy(), initial_ranks[indices])
            ids[indices][: len(merged)], counts[word_index] = merged, len(merged)
        return pa.ListArray.from_arrays(
            offsets(counts), ids[concat_ranges(starts, counts)]
        )

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, boundary: np.ndarray
    ) -> list[np.ndarray]:
        n_rows, width = tokens.shape
        merged = self._merge_at(
            tokens.ravel(), ranks.ravel(), np.arange(n_rows) * width + boundary
        )
        tokens, ranks = (values.reshape(n_rows, width - 1) for values in merged)
        ranks[:, -1:] = NO_MERGE
        return [tokens, ranks]

    def _merge_long(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merge all non-overlapping lowest-rank pairs at once so the iteration count does not grow with word length."""
        while (min_rank := ranks.min()) != NO_MERGE:
            indices = np.flatnonzero(ranks == min_rank)
            run_start = np.maximum.accumulate(
                np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
            )
            tokens, ranks = self._merge_at(
                tokens, ranks, indices[(indices - run_start) % 2 == 0]
            )
            ranks[-1] = NO_MERGE
        return tokens

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, indices: np.ndarray
    ) -> list[np.ndarray]:
        """Merge each token at the ascending ``indices`` with the next one. The caller must reset end-of-word ranks."""
        tokens[indices] = self._merged_ids[ranks[indices]]
        keep_mask = np.ones(len(tokens), bool)
        keep_mask[indices + 1] = False
        tokens = tokens[keep_mask]
        ranks = ranks[keep_mask]
        indices = indices - np.arange(len(indices))
        for left in (indices - 1, indices):
            ranks[left] = self._ranks(tokens[left], tokens.take(left + 1, mode="clip"))
        return [tokens, ranks]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. A missing pair returns -1, which wraps to ``NO_MERGE`` as uint32."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )


def _concat_list_groups(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the consecutive lists in each group defined by ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused code point from 256."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(substitutes))
        for byte in range(256)
    ]


def _spellings(spec: Mapping) -> pa.Array:
    """Build the lookup from token id to decoded bytes. Without a decoder, vocabulary tokens are used verbatim."""
    byte_decoder = {ord(char): byte for byte, char in enumerate(_bytes_to_unicode())}
    bytes_by_id = {
        token_id: (
            token.translate(byte_decoder).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, token_id in spec["model"]["vocab"].items()
    } | {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def _get_split_pattern(spec: Mapping) -> str:
    """Return the pre-tokenization regex, rejecting settings under which the ids would differ from ``tokenizers``."""
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    normalizer = spec["normalizer"] or {"normalizers": []}
    *splits, to_bytes = splitter.get("pretokenizers", [splitter])
    steps = normalizer.get("normalizers", [normalizer])
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if steps else []),
    )
    supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
        and to_bytes.get("type") == "ByteLevel"
        and not to_bytes["add_prefix_space"]
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
    )
    if supported and to_bytes["use_regex"] and not splits and not steps:
        return PATTERN_WITH_SPACES
    word_split = {
        "type": "Split",
        "pattern": {"Regex": PATTERN_WITHOUT_SPACES},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    valid_steps = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
    if (
        supported
        and not to_bytes["use_regex"]
        and splits == [word_split]
        and all(step in valid_steps for step in steps)
    ):
        return PATTERN_WITHOUT_SPACES
    raise ValueError(
        "Only byte-level BPE vocabularies, with white space kept or with word ends marked, are supported"
    )
