"""Find and remove repeated passages using prefix-partitioned suffix trees.

A maximal repeat is an internal node of the corpus's suffix tree whose leaves are not all preceded by the same word.
Only repeats of at least ``window`` words matter, so two hash-based filters prune suffixes that cannot start one:

1. Minimizers (the ``anchor`` column) identify the segments of each text that may contain a repeat.
2. Within these segments, a suffix is a candidate if its first window also occurs elsewhere after a different word.

Candidate suffixes are inserted into the tree, whose deep internal nodes give the position and length of each repeat.

Each edit to one copy of a passage would add a candidate suffix to every other copy. When only word coverage is needed,
frequent passages are therefore split into chunks first, and only two representative copies of each are inserted.

Words are delimited by ASCII whitespace and compared without normalization.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import join_metadata, document_key, text_digest
from tablewright.llm.suffix_tree import LEAVES_SCHEMA, deep_nodes
from tablewright.llm.words import (
    WordSpans,
    blocks,
    map_texts,
    offsets,
    concat_ranges,
    rolling_hashes,
    to_utf8,
)
from tablewright.plans.lineage import Snapshot, store, materialize_with_cleanup
from tablewright.plans.skew import prepare_for_skew_join

GROUP_WORDS = 1_000_000
# Truncate each leaf to the windows of this many start positions, including its own; later leaves cover the rest of the
# text. In a large group of near-duplicates, the total size of full suffixes would be quadratic in the text length.
START_POSITIONS_PER_LEAF = 4
LEAVES_PER_BATCH = 100_000
# Average number of windows per chunk of a frequent passage. An edit only changes the adjacent chunks.
CHUNK_WINDOWS = 32

SEGMENTS_SCHEMA = "text_id bigint, first int, text binary, windows array<bigint>"
CHUNKS_SCHEMA = (
    "stretch_id bigint, offset int, count int, text_id bigint, start int, digest binary"
)


def find_maximal_repeats(
    docs: DataFrame, window: int = 35, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of each repeat not contained in a longer one. Repeats may overlap.

    Each repeat is a suffix tree node: a sequence of at least ``window`` words that also occurs elsewhere. If
    ``START_POSITIONS_PER_LEAF`` or more other repeats start inside it, it is returned as overlapping parts. See
    ``find_repeated_spans`` for position semantics and the handling of edge cases and empty input.
    """
    return _explode_document_spans(
        docs,
        materialize_with_cleanup(
            docs.sparkSession, partial(_find_repeats_by_text, docs, window, group_words)
        ),
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 35, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of each maximal span of repeated windows.

    Positions are zero-based word offsets, and ``end`` is exclusive. A window is ``window`` consecutive words. It is
    repeated if the same words occur at any other position, in the same document or another. Null, empty and shorter
    texts have no windows. Each row is a separate document regardless of its id, so duplicate rows count as repeats.
    Each task holds subtrees of about ``group_words`` words in memory at a time. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    return _explode_document_spans(
        docs,
        materialize_with_cleanup(
            docs.sparkSession, partial(_find_spans_by_text, docs, window, group_words)
        ),
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    group_words: int = GROUP_WORDS,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every occurrence of the spans found by ``find_repeated_spans``. The remaining text is not rescanned.

    Returns one row per input row, with ``document`` (the original row as a struct), ``n_words``, ``n_removed`` and
    ``kept_text``. With ``keep_layout``, only the spans and their trailing whitespace are removed, and texts without
    repeats, including nulls, are unchanged. Otherwise the remaining words are joined by single spaces, and nulls
    become empty strings.
    """
    spans = materialize_with_cleanup(
        docs.sparkSession, partial(_find_spans_by_text, docs, window, group_words)
    )

    def remove_spans_batch(texts: pa.Array, text_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[block], text_spans[block], keep_layout)
                for block in blocks(texts)
            ]
        )

    text = F.col("document.text")
    removal_result = F.arrow_udf(
        remove_spans_batch, "n_words bigint, n_removed bigint, kept binary"
    )(to_utf8(text), "spans")
    keyed_docs = docs.select(
        F.struct("*").alias("document"), text_digest().alias("digest")
    )
    cleaned_docs = join_metadata(keyed_docs, spans, "digest", "left").select(
        "document", removal_result.alias("cut")
    )
    kept_text = F.coalesce(F.col("cut.kept").cast("string"), text).alias("kept_text")
    return cleaned_docs.select("document", "cut.n_words", "cut.n_removed", kept_text)


def _explode_document_spans(docs: DataFrame, spans_by_text: DataFrame) -> DataFrame:
    with_spans = docs.select("doc_id", text_digest().alias("digest")).join(
        spans_by_text, "digest"
    )
    return with_spans.select("doc_id", F.inline("spans"))


def _find_spans_by_text(docs: DataFrame, window: int, group_words: int) -> DataFrame:
    return _find_repeats_by_text(docs, window, group_words, in_pieces=True).withColumn(
        "spans", _merge_spans(F.col("spans"))
    )


def _find_repeats_by_text(
    docs: DataFrame, window: int, group_words: int, in_pieces: bool = False
) -> DataFrame:
    """Return ``digest`` and ``spans`` for each distinct text with repeats.

    Texts are deduplicated before the tree is built. With ``in_pieces``, a passage that occurs more than twice may be
    returned as several overlapping spans.
    """
    runs_schema = "n_words int, runs array<struct<anchor: bigint, places: int, first: int, count: int>>"
    minimizer_runs = Snapshot(
        docs.select(
            document_key().alias("key"),
            text_digest().alias("digest"),
            map_texts(
                F.col("text"),
                partial(_compute_minimizer_runs, window=window),
                runs_schema,
            ).alias("anchors"),
        ).select(
            F.monotonically_increasing_id().alias("text_id"),
            "key",
            "digest",
            "anchors.*",
        )
    )
    first_copy = F.min(F.struct("text_id", "key", "n_words")).alias("first")
    by_digest = minimizer_runs.rows.where(F.col("n_words") >= window).groupBy("digest")
    texts = store(
        by_digest.agg(first_copy, F.count("*").alias("copies")).select(
            "digest", "first.*", "copies"
        )
    )
    candidates = store(
        _find_candidate_runs(
            join_metadata(minimizer_runs.rows, texts, "text_id", "semi")
        ).join(texts, "text_id")
    )
    minimizer_runs.discard()

    candidate_texts = join_metadata(
        docs.select(document_key().alias("key"), to_utf8(F.col("text")).alias("text")),
        candidates,
        "key",
    )
    segments = _extract_segments(candidate_texts.withColumn("origin", F.lit(0)), window)
    if in_pieces:
        repeats = _find_repeats_chunked(segments, window, group_words)
    else:
        repeats = _find_repeats(segments.rows, window, group_words)
    passage = F.struct("start", (F.col("start") + F.col("depth")).alias("end"))
    passages = repeats.groupBy("text_id").agg(
        F.sort_array(F.collect_list(passage)).alias("passages")
    )

    full_text_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))
    )
    spans = F.when(F.col("copies") > 1, full_text_span).otherwise(
        _drop_nested_spans(F.col("passages"))
    )
    with_repeats = texts.join(passages, "text_id", "left").where(
        "copies > 1 OR passages IS NOT NULL"
    )
    return with_repeats.select("digest", spans.alias("spans"))


def _compute_minimizer_runs(texts: list[bytes], window: int) -> pa.Array:
    """Return runs of consecutive windows that share a minimizer, with the minimizer's occurrence count in each run.

    A window's minimizer is the smallest hash among its n-grams, where n is half the window size. It depends only on
    the window's words, so equal windows have equal minimizers. About ``window / 4`` adjacent windows share each one.
    """
    words = WordSpans(texts)
    ngram_size = (window + 1) // 2
    starts = words.window_starts(window)
    min_hashes = ngram_hashes = rolling_hashes(words.hashes(), ngram_size)
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    minimizers = min_hashes[starts]

    is_run_start = np.diff(starts, prepend=-2) > 1
    is_run_start[1:] |= minimizers[1:] != minimizers[:-1]
    is_run_start[np.isin(starts, words.bounds)] = True
    # If the minimizer is unchanged after its n-gram slides out of the window, it must occur at another position too.
    is_recurrence = ~is_run_start & (ngram_hashes[starts - 1] == minimizers)
    run_starts = np.flatnonzero(is_run_start)
    bounds = np.searchsorted(starts[run_starts], words.bounds)
    fields = {
        "anchor": minimizers[run_starts].view(np.int64),
        "places": 1 + np.add.reduceat(is_recurrence, run_starts, dtype=np.int32),
        "first": (
            starts[run_starts] - np.repeat(words.bounds[:-1], np.diff(bounds))
        ).astype(np.int32),
        "count": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }
    runs = pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())
    return pa.record_batch(
        {"n_words": words.counts.astype(np.int32), "runs": runs}
    ).to_struct_array()


def _find_candidate_runs(minimizer_runs: DataFrame) -> DataFrame:
    """Return each text's ``runs`` that may contain repeats. A window with a unique minimizer cannot be repeated."""
    runs = minimizer_runs.select("text_id", F.inline("runs"))
    repeated_minimizers = (
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .where("places > 1")
        .select("anchor")
    )
    candidates = join_metadata(
        runs, prepare_for_skew_join(repeated_minimizers, ["anchor"]), "anchor", "semi"
    )
    return candidates.groupBy("text_id").agg(
        F.collect_list(F.struct("first", "count")).alias("runs")
    )


def _extract_segments(candidate_texts: DataFrame, window: int) -> Snapshot:
    """Extract the segments covered by the ``runs`` of each ``text``. ``origin`` is its word offset in the document."""
    runs = candidate_texts.select(
        "text_id", "origin", "text", "runs.first", "runs.count"
    )
    segments = runs.mapInArrow(
        partial(_generate_segments, window=window), SEGMENTS_SCHEMA
    )
    return Snapshot(segments.withColumn("stretch_id", F.monotonically_increasing_id()))


def _generate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs into segments with a word offset (``first``), ``text`` and window hashes (``windows``)."""
    for texts in (batch[block] for batch in batches for block in blocks(batch["text"])):
        words, counts = (
            WordSpans(texts["text"].to_pylist()),
            texts["count"].flatten().to_numpy(),
        )
        row_indices = np.repeat(
            np.repeat(np.arange(len(texts)), pc.list_value_length(texts["count"])),
            counts,
        )
        positions = np.sort(
            words.bounds[row_indices]
            + concat_ranges(texts["first"].flatten().to_numpy(), counts)
        )
        bounds = np.flatnonzero(
            np.pad(
                (np.diff(positions) > 1) | (np.diff(row_indices) > 0),
                1,
                constant_values=True,
            )
        )
        row_indices = row_indices[bounds[:-1]]
        first_words = positions[bounds[:-1]]
        last_words = positions[bounds[1:] - 1] + window - 1
        byte_ranges = zip(
            words.starts[first_words].tolist(), words.ends[last_words].tolist()
        )
        columns = {
            "text_id": texts["text_id"].take(row_indices),
            "first": (
                texts["origin"].to_numpy()[row_indices]
                + first_words
                - words.bounds[row_indices]
            ).astype(np.int32),
            "text": pa.array(
                [
                    b" ".join(words.data[start:end].split())
                    for start, end in byte_ranges
                ],
                pa.binary(),
            ),
            "windows": pa.ListArray.from_arrays(
                bounds, rolling_hashes(words.hashes(), window)[positions].view(np.int64)
            ),
        }
        yield pa.record_batch(columns)


def _find_repeats_chunked(
    stretches: Snapshot, window: int, group_words: int
) -> DataFrame:
    """Return rows covering the same words as ``_find_repeats``. Discards ``stretches`` once it is no longer needed.

    Only the first and last copy of each chunk are inserted, so the tree still contains every distinct window, and
    every repeated window twice. The remaining copies are known duplicates and are reported as repeats in full.
    """
    texts = stretches.rows.drop("windows").withColumnRenamed("first", "origin")
    with_boundaries = join_metadata(
        texts, store(_find_chunk_boundaries(stretches.rows)), "stretch_id", "left"
    )
    raw_chunks = with_boundaries.mapInArrow(
        partial(_generate_chunks, window=window), CHUNKS_SCHEMA
    )
    chunks = store(raw_chunks.withColumn("piece_id", F.monotonically_increasing_id()))
    first_and_last_ids = F.array_distinct(
        F.array(F.min("piece_id"), F.max("piece_id"))
    ).alias("ids")
    representative_ids = store(
        chunks.groupBy("digest")
        .agg(first_and_last_ids)
        .select(F.explode("ids").alias("piece_id"))
    )

    runs = F.collect_list(F.struct(F.col("offset").alias("first"), "count")).alias(
        "runs"
    )
    representative_runs = store(
        join_metadata(chunks, representative_ids, "piece_id", "semi")
        .groupBy("stretch_id")
        .agg(runs)
    )
    tree_segments = _extract_segments(
        join_metadata(texts, representative_runs, "stretch_id"), window
    )
    stretches.discard()
    chunk_length = (F.col("count") + window - 1).alias("depth")
    duplicate_chunks = join_metadata(
        chunks, representative_ids, "piece_id", "anti"
    ).select("text_id", "start", chunk_length)
    return _find_repeats(tree_segments.rows, window, group_words).unionByName(
        duplicate_chunks
    )


def _build_window_transitions(stretches: DataFrame) -> DataFrame:
    """Return each ``window`` with its ``stretch_id``, ``offset``, and ``previous`` and ``next`` windows, if any."""
    null_hash = F.lit(None).cast("bigint")
    size = F.size("windows")
    transitions = F.arrays_zip(
        F.col("windows").alias("window"),
        F.slice(F.array_prepend("windows", null_hash), 1, size).alias("previous"),
        F.slice(F.array_append("windows", null_hash), 2, size).alias("next"),
    )
    exploded = stretches.select(
        "stretch_id", F.posexplode(transitions).alias("offset", "step")
    )
    return exploded.select("stretch_id", "offset", "step.*")


def _find_chunk_boundaries(stretches: DataFrame) -> DataFrame:
    """Return the chunk start offsets (``cuts``) of each segment. They affect performance, but never the result.

    A frequent passage is split where it diverges from or rejoins the typical wording, and at content-defined
    boundaries, which are chosen by window hash and match across copies. A window's typical neighbours are taken from
    one occurrence sampled by hash, so a rare variant is selected only in proportion to its frequency.
    """
    neighbours = {"previous": F.hash("previous"), "next": F.hash("next")}
    transitions = _build_window_transitions(stretches).withColumns(neighbours)
    sampled_neighbours = [
        F.min_by(side, F.hash("stretch_id", "offset")).alias(f"usual_{side}")
        for side in neighbours
    ]
    frequent_windows = store(
        transitions.groupBy("window")
        .agg(F.count("*").alias("copies"), *sampled_neighbours)
        .where("copies > 2")
        .drop("copies")
    )
    split_before = (F.col("previous") != F.col("usual_previous")) | (
        F.col("window") % CHUNK_WINDOWS == 0
    )
    split_after = F.col("next") != F.col("usual_next")
    split_offsets = F.array_compact(
        F.array(
            F.when(split_before, F.col("offset")),
            F.when(split_after, F.col("offset") + 1),
        )
    )
    boundaries = (
        join_metadata(transitions, frequent_windows, "window")
        .where(split_before | split_after)
        .select("stretch_id", F.explode(split_offsets).alias("cut"))
    )
    return boundaries.groupBy("stretch_id").agg(F.collect_list("cut").alias("cuts"))


def _generate_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into chunks, each with an ``offset``, a window ``count`` and a 128-bit ``digest`` of its words."""
    for segments in (
        batch[block] for batch in batches for block in blocks(batch["text"])
    ):
        words, split_offsets = WordSpans(segments["text"].to_pylist()), segments["cuts"]
        bounds = offsets(words.counts - window + 1)
        inner_bounds = (
            np.repeat(bounds[:-1], pc.list_value_length(split_offsets).fill_null(0))
            + split_offsets.flatten().to_numpy()
        )
        chunk_bounds = np.union1d(bounds, inner_bounds)
        row_indices = np.searchsorted(bounds, chunk_bounds[:-1], side="right") - 1
        local_offsets = chunk_bounds[:-1] - bounds[row_indices]
        counts = np.diff(chunk_bounds)
        first_words = words.bounds[row_indices] + local_offsets
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + counts + window - 2].tolist(),
        )
        digests = [
            hashlib.sha256(words.data[start:end]).digest()[:16]
            for start, end in byte_ranges
        ]
        columns = {
            "stretch_id": segments["stretch_id"].take(row_indices),
            "offset": local_offsets.astype(np.int32),
            "count": counts.astype(np.int32),
            "text_id": segments["text_id"].take(row_indices),
            "start": (
                segments["origin"].to_numpy()[row_indices] + local_offsets
            ).astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(columns)


def _find_repeats(stretches: DataFrame, window: int, group_words: int) -> DataFrame:
    """Return ``text_id``, ``start`` and ``depth`` of the repeat found at each candidate start position."""
    with_start_positions = join_metadata(
        stretches.drop("windows"), store(_openings(stretches)), "stretch_id"
    )
    return deep_nodes(
        with_start_positions.mapInArrow(
            partial(_generate_suffix_leaves, window=window), LEAVES_SCHEMA
        ),
        window,
        group_words,
    )


def _openings(stretches: DataFrame) -> DataFrame:
    """Return the sorted candidate start positions (``openings``) of each segment.

    A segment's first window is treated as if preceded by a unique word.
    """
    transitions = _build_window_transitions(stretches)
    is_left_maximal = F.expr(
        "count(*) > 1 AND (count(previous) < count(*) OR min(previous) != max(previous))"
    )
    start_windows = store(
        transitions.groupBy("window")
        .agg(is_left_maximal.alias("opens"))
        .where("opens")
        .select("window")
    )
    windows = stretches.select(
        "stretch_id", F.posexplode("windows").alias("offset", "window")
    )
    start_positions = join_metadata(windows, start_windows, "window", "semi")
    return start_positions.groupBy("stretch_id").agg(
        F.sort_array(F.collect_list("offset")).alias("openings")
    )


def _generate_suffix_leaves(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield suffix tree leaves for the candidate start positions of each segment.

    All occurrences of any other window are preceded by the same word. They therefore lie at the same offset from the
    same start window, and are grouped in its subtree.
    """
    for segments in (
        batch[block] for batch in batches for block in blocks(batch["text"])
    ):
        words = WordSpans(segments["text"].to_pylist())
        local_offsets = segments["openings"].flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(segments)), pc.list_value_length(segments["openings"])
        )
        leaf_starts = words.bounds[row_indices] + local_offsets
        cutoffs = np.pad(
            leaf_starts, (0, START_POSITIONS_PER_LEAF), constant_values=words.bounds[-1]
        )[START_POSITIONS_PER_LEAF:]
        leaf_ends = np.minimum(cutoffs + window - 1, words.bounds[row_indices + 1])
        doc_offsets = segments["first"].to_numpy()[row_indices] + local_offsets
        occurrences = pa.record_batch(
            {"text_id": segments["text_id"].take(row_indices), "start": doc_offsets}
        )
        for batch_start in range(0, len(leaf_starts), LEAVES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + LEAVES_PER_BATCH)
            yield _build_deduplicated_leaves(
                words,
                leaf_starts[batch_slice],
                leaf_ends[batch_slice],
                occurrences[batch_slice],
            )


def _build_deduplicated_leaves(
    words: WordSpans,
    leaf_starts: np.ndarray,
    leaf_ends: np.ndarray,
    places: pa.RecordBatch,
) -> pa.RecordBatch:
    """Build leaves from word ranges, merging identical paths into one leaf that lists all their occurrences."""
    byte_ranges = zip(
        words.starts[leaf_starts].tolist(), (words.ends[leaf_ends - 1] + 1).tolist()
    )
    paths = pa.array(
        [words.data[start:end] for start, end in byte_ranges], pa.binary()
    ).dictionary_encode()
    leaf_indices = paths.indices.to_numpy()
    order = np.argsort(leaf_indices, kind="stable")
    bounds = offsets(np.bincount(leaf_indices))
    columns = {
        "path": paths.dictionary,
        "n_words": (leaf_ends - leaf_starts)[order[bounds[:-1]]].astype(np.int32),
        "places": pa.ListArray.from_arrays(
            bounds, places.take(order).to_struct_array()
        ),
    }
    return pa.record_batch(columns)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in the preceding span. Assumes spans are sorted by start, with non-decreasing ends."""
    return F.filter(
        spans,
        lambda span, index: span["end"] > F.zeroifnull(F.get(spans, index - 1)["end"]),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["start"] > left["end"], F.lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(F.get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, F.get(spans, index + 1))
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, keep_layout: bool) -> pa.Array:
    """Return total and removed word counts and the remaining text. With ``keep_layout``, null means unchanged."""
    words = WordSpans(texts.to_pylist())
    removed_counts, kept_texts = [], []
    for index, text_spans in enumerate(spans.to_pylist()):
        position = words.text_starts[index]
        text_end = words.text_starts[index + 1] - 1
        starts = words.starts[words.bounds[index] : words.bounds[index + 1]]
        parts = []
        for span in text_spans or ():
            parts.append(words.data[position : starts[span["start"]]])
            position = starts[span["end"]] if span["end"] < len(starts) else text_end
        kept_text = b"".join([*parts, words.data[position:text_end]])
        removed_counts.append(
            sum(span["end"] - span["start"] for span in text_spans or ())
        )
        if keep_layout:
            kept_texts.append(kept_text if text_spans else None)
        else:
            kept_texts.append(b" ".join(kept_text.split()))
    fields = [
        words.counts,
        pa.array(removed_counts, pa.int64()),
        pa.array(kept_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept"])
