"""Vectorized pre-tokenization: split a batch of texts into the words within which BPE merges are applied."""

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

# Patterns implemented by ``split_words``: one for byte-level vocabularies, one for vocabularies that drop whitespace.
PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PATTERN_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)
CHARACTER_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}


def split_words(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return all matches of ``pattern`` in each text. Only the two patterns defined above are supported."""
    data, text_offsets = get_bytes_and_offsets(texts)
    classes = _classify_bytes(data)
    is_continuation = (data & 0xC0) == 0x80
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    if pattern == PATTERN_WITHOUT_SPACES:
        is_word_start[:-1] |= (classes == NUMBER) & ~is_continuation
    else:
        # The last whitespace character before a word is split off, or prefixed to the word if it is an ASCII space.
        is_last_space = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:-1]
        )
        is_prefix_space = is_last_space & (data[:-1] == ord(" "))
        is_word_start[:-2] |= is_prefix_space
        is_word_start[1:-1] &= ~is_prefix_space
        standalone_offsets = np.flatnonzero(is_last_space & ~is_prefix_space)
        while is_continuation[standalone_offsets].any():
            standalone_offsets -= is_continuation[standalone_offsets]
        is_word_start[standalone_offsets] = True

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]
    )
    starts = starts[:-1]
    if pattern == PATTERN_WITHOUT_SPACES:
        is_non_space = classes[starts] != SPACE
        words = words.filter(is_non_space)
        starts = starts[is_non_space]
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), words)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets, including the final end offset, of a string or binary array without nulls."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. The input must be valid UTF-8."""
    ascii_classes = _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii_offsets]
    code_points = np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = _classify_code_points(distinct_code_points)
    classes[non_ascii_offsets] = lookup[code_points][np.cumsum(encoded >= 0xC0) - 1]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, since Python's uses a different Unicode version."""
    characters = "".join(map(chr, code_points))
    classes = dict.fromkeys(characters, OTHER)
    for char_class, pattern in CHARACTER_CLASSES.items():
        classes |= dict.fromkeys(
            normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(characters),
            char_class,
        )
    return np.array(list(classes.values()), np.uint8)
