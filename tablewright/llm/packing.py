"""Pack tokenized documents into training sequences and report a lower bound on the number of sequences needed."""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tablewright.llm.bpe import (
    ENCODING_BLOCK_BYTES,
    ID_BYTES,
    BpeTokenizer,
    token_count,
)
from tablewright.llm.corpus import join_metadata
from tablewright.llm.words import map_texts
from tablewright.operators.ordering import number_rows
from tablewright.plans.lineage import Snapshot, store, materialize_with_cleanup
from tablewright.plans.skew import get_shuffle_partitions

PACKED_SCHEMA = "item bigint, length bigint, partition int, bin bigint, offset bigint, bins bigint, bound bigint"


def chunk_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``token_ids``. Only a document's first chunk can be shorter than ``capacity``. Null or empty text produces one
    chunk containing only ``end_id``. Rows are chunked independently, including those with null or duplicate ids.
    """
    end_token = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[max(end - chunk_bytes, 0) : end]
            for end in reversed(range(len(ids), 0, -chunk_bytes))
        ]

    def encode_and_chunk(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                split_ids(ids + end_token)
                for ids in tokenizer.encode_block(texts).to_pylist()
            ],
            pa.list_(pa.binary()),
        )

    chunks = map_texts(
        F.make_valid_utf8("text"),
        encode_and_chunk,
        "array<binary>",
        ENCODING_BLOCK_BYTES,
    )
    return (
        docs.select("doc_id", chunks.alias("pieces"))
        .withColumn("first_length", token_count(F.col("pieces")[0]))
        .select(
            "doc_id",
            "first_length",
            F.posexplode_outer("pieces").alias("piece", "token_ids"),
        )
        .select(
            "doc_id",
            "piece",
            F.greatest(
                F.col("first_length") + (F.col("piece") - 1).cast("bigint") * capacity,
                F.lit(0),
            ).alias("start"),
            token_count(F.col("token_ids")).alias("length"),
            "token_ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    chunks_per_partition: int = 50_000,
    exchange: bool = True,
) -> DataFrame:
    """Bin-pack chunks into sequences of at most ``capacity`` tokens. Requires ``doc_id``, ``piece`` and ``length``.

    Chunks are hash-partitioned into groups of about ``chunks_per_partition`` to avoid skew from large sources or
    duplicates. Each partition is packed with best-fit decreasing and is final if it reaches its lower bound. Partitions
    with an optimality gap are paired up and repacked together until a full round no longer reduces the sequence count.
    If ``exchange`` is false, the initial packing is returned.

    Adds ``sequence_id``, ``offset`` (contiguous from 0) and the optimality certificate: ``partition_id``,
    ``partition_sequences`` and ``partition_bound``. Existing columns with these names are overwritten; all others are
    preserved. Duplicate rows are packed separately, chunks of equal length are interchangeable, and empty input
    produces empty output. Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    has_valid_length = F.col("row.length").between(1, capacity)
    with_ids = chunks.select(
        F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
    )
    snapshot = Snapshot(
        with_ids, pieces=F.count("*"), fitting=F.count_if(has_valid_length)
    )
    if snapshot.measures["fitting"] < snapshot.measures["pieces"]:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    partitions = max(math.ceil(snapshot.measures["pieces"] / chunks_per_partition), 1)
    partition_id = F.pmod(
        F.xxhash64("row.doc_id", "row.piece", "item"), F.lit(partitions)
    ).cast("int")
    items = snapshot.rows.select(
        "item",
        F.col("row.length").cast("bigint").alias("length"),
        partition_id.alias("partition"),
    )
    assignments = materialize_with_cleanup(
        chunks.sparkSession,
        partial(_pack_and_rebalance, items, capacity, partitions, exchange),
    )
    new_columns = {
        "sequence_id": F.col("bin") * partitions + F.col("partition"),
        "offset": F.col("offset"),
        "partition_id": F.col("partition"),
        "partition_sequences": F.col("bins"),
        "partition_bound": F.col("bound"),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return (
        join_metadata(snapshot.rows, assignments, "item")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training sequences.

    Returns ``sequence_id``, ``token_ids``, and the ``doc_ids`` and ``offsets`` of each sequence's chunks.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _pack_and_rebalance(
    items: DataFrame, capacity: int, partitions: int, exchange: bool
) -> DataFrame:
    num_tasks = min(partitions, get_shuffle_partitions(items.sparkSession))
    starts_bin = F.col("offset") == 0
    starts_partition_with_gap = (
        starts_bin & (F.col("bin") == 0) & (F.col("bins") > F.col("bound"))
    )
    metrics = {
        "bins": F.count_if(starts_bin),
        "gaps": F.count_if(starts_partition_with_gap),
    }

    by_partition = items.repartitionById(num_tasks, "partition").groupBy("partition")
    state = Snapshot(
        by_partition.applyInArrow(
            lambda rows: _pack_partition(rows, capacity), PACKED_SCHEMA
        ),
        **metrics,
    )
    for iteration in count():
        if not exchange or state.measures["gaps"] < 2:
            break
        with_gaps = state.rows.where(starts_partition_with_gap).select("partition")
        numbered = number_rows(
            with_gaps, [F.xxhash64("partition", F.lit(iteration))], "seat"
        )
        pairs = store(numbered.selectExpr("partition", "int((seat - 1) div 2) AS pair"))
        paired = state.rows.join(pairs, "partition", "left")
        by_pair = (
            paired.where("pair IS NOT NULL")
            .repartitionById(num_tasks, "pair")
            .groupBy("pair")
        )
        repacked = by_pair.applyInArrow(
            lambda rows: _repack_partition_pair(rows.drop_columns("pair"), capacity),
            PACKED_SCHEMA,
        )
        previous = state
        state = Snapshot(
            repacked.unionByName(paired.where("pair IS NULL").drop("pair")), **metrics
        )
        previous.discard()
        if state.measures["bins"] == previous.measures["bins"]:
            break
    return state.rows


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by("item")
    bins, offsets = best_fit_decreasing(items["length"].to_numpy(), capacity)
    return _build_packing_result(
        items, items["partition"][0].as_py(), bins, offsets, capacity
    )


def _repack_partition_pair(items: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together, taking the better of repacking only underfilled bins and repacking all bins.

    If this reduces the bin count, redistribute the bins round-robin between the two partitions.
    """
    items = items.sort_by("item")
    lengths = items["length"].to_numpy()
    offsets = items["offset"].to_numpy()
    partitions, partition_indices = np.unique(items["partition"], return_inverse=True)
    _, bins = np.unique(
        items["bin"].to_numpy() * len(partitions) + partition_indices,
        return_inverse=True,
    )

    def repack(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new_bins = bins + len(items)
        new_offsets = offsets.copy()
        new_bins[mask], new_offsets[mask] = best_fit_decreasing(lengths[mask], capacity)
        return np.unique(new_bins, return_inverse=True)[1], new_offsets

    underfilled = np.bincount(bins, lengths)[bins] < capacity
    new_bins, new_offsets = min(
        repack(underfilled),
        repack(np.ones_like(underfilled)),
        key=lambda packing: packing[0].max(),
    )
    if new_bins.max() >= bins.max():
        return items
    new_bins, partition_indices = np.divmod(new_bins, len(partitions))
    partition_masks = {
        partitions[index]: partition_indices == index
        for index in np.unique(partition_indices)
    }
    return pa.concat_tables(
        _build_packing_result(
            items.filter(mask), partition, new_bins[mask], new_offsets[mask], capacity
        )
        for partition, mask in partition_masks.items()
    )


def _build_packing_result(
    items: pa.Table,
    partition: int,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    return pa.table(
        {
            "item": items["item"],
            "length": items["length"],
            "partition": np.full(len(items), partition, np.int32),
            "bin": bins,
            "offset": offsets,
            "bins": np.full(len(items), bins.max() + 1),
            "bound": np.full(
                len(items), bin_count_lower_bound(items["length"].to_numpy(), capacity)
            ),
        }
    )
