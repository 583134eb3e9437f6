import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tablewright.llm.bpe import BpeTokenizer
from tablewright.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.llm.texts import make_edge_case_rows, random_words, with_conflicting_columns
from tests.support import to_multiset

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def collect_and_check_sequences(rows, capacity: int) -> dict[int, list]:
    """Group chunks by sequence, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 31), st.lists(st.integers(0, 30), min_size=1, max_size=7))
def test_lower_bound_never_exceeds_optimal_bin_count(capacity, draws):
    lengths = [1 + draw % capacity for draw in draws]
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= min_bin_count(lengths, capacity)
    )


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 9, 9), ([34] * 10, 5), ([70] * 3 + [35] * 4, 5)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert bin_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_decreasing_matches_reference():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 100), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins, _ = best_fit_decreasing(lengths, 100)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


def test_exchange_reduces_sequence_count_and_preserves_optimal_partitions(frame):
    rng = random.Random(2)
    rows = [(doc_id, 0, rng.randint(15, 60)) for doc_id in range(1_500)]
    baseline, exchanged = (
        pack_chunks(frame(PIECES_SCHEMA, rows), 100, 60, exchange).collect()
        for exchange in (False, True)
    )
    assert len(collect_and_check_sequences(exchanged, 100)) < len(
        collect_and_check_sequences(baseline, 100)
    )
    assert to_multiset(row[:3] for row in exchanged) == to_multiset(rows)
    optimal_rows = {
        row for row in baseline if row.partition_sequences == row.partition_bound
    }
    assert optimal_rows and optimal_rows <= set(exchanged)
    for partition_id in {row.partition_id for row in exchanged}:
        partition_rows = [row for row in exchanged if row.partition_id == partition_id]
        expected_stats = len(
            collect_and_check_sequences(partition_rows, 100)
        ), bin_count_lower_bound(np.array([row.length for row in partition_rows]), 100)
        assert {
            (row.partition_sequences, row.partition_bound) for row in partition_rows
        } == {expected_stats}


def test_packing_preserves_all_tokens_of_edge_case_rows(corpus, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    capacity = 64
    rows = [
        (1, "a" + " a" * 62),
        (2, "a" + " a" * 63),
        (3, " ".join(random_words(3, 9))),
        *make_edge_case_rows(20_000),
    ]
    hf_tokenizer = tokenizers.Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        spans = enumerate(zip(boundaries, boundaries[1:]))
        expected += [
            (doc_id, i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in spans
        ]

    chunks = chunk_documents(
        with_conflicting_columns(corpus(rows)), BpeTokenizer(path), capacity, end_id=0
    )
    packed = pack_chunks(chunks, capacity)
    assert to_multiset(packed.select(chunks.columns)) == to_multiset(expected)
    sequences = collect_and_check_sequences(packed.collect(), capacity)
    expected_sequences = [
        (seq_id, b"".join(chunk.token_ids for chunk in seq_chunks))
        for seq_id, seq_chunks in sequences.items()
    ]
    assert to_multiset(
        assemble_sequences(packed).select("sequence_id", "token_ids")
    ) == to_multiset(expected_sequences)


def test_passes_through_extra_columns_and_handles_empty_input(frame):
    schema = f"{PIECES_SCHEMA}, item string, bin string, offset string"
    (row,) = pack_chunks(
        frame(schema, [(1, 0, 5, "mine", "mine", "replaced")]), 8
    ).collect()
    assert (row.item, row.bin, row.offset) == ("mine", "mine", 0)
    assert pack_chunks(frame(PIECES_SCHEMA, []), 8).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(frame, length):
    with pytest.raises(ValueError, match="length"):
        pack_chunks(frame(PIECES_SCHEMA, [(1, 0, length)]), 8)
