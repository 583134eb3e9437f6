"""Split SQL scripts into statements in parallel, with one task per file split.

A semicolon terminates a statement only outside quotes and comments, and a task cannot know the lexer state at the
start of its split. It therefore computes the statement boundaries and end state for every possible start state.
Chaining these summaries resolves each split's actual start state, which selects the correct boundaries (Ge et al.,
SIGMOD 2019). The only text shuffled is that of statements spanning a chunk or split boundary.

Quote escaping follows the given ``Quoting``. Nested block comments are not supported.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.plans.lineage import store
from tablewright.sources.quoting import COMMENT, STANDARD_QUOTING, Quoting

# A client meta-command such as \connect, treated as a statement terminated by a newline.
CLIENT_COMMAND = r"\\[^\r\n]*+[\r\n]"
# Delimiters that may still be open at the end of a chunk. A lexer state is an index into this tuple.
OPENING_DELIMITERS = (b"", b"'", b'"', b"`", b"$$", b"/*", b"--", b"#", b"\\")

# Split files before an opening parenthesis: every inserted row has one regardless of formatting, and no token spans it.
# It may follow a backslash, but inside quotes an escaped parenthesis gives the same lexer state as an unescaped one.
SPLIT_MARKER = "("
STRETCH_BYTES = 1 << 18


def read_statements(
    spark: SparkSession, locations: Iterable[str], quoting: Quoting = STANDARD_QUOTING
) -> DataFrame:
    """Return each statement's ``text`` (including leading comments), ``script`` and ``statement_no`` within the script.

    Each file is one script, except that a folder's ``part-*`` files form a single script, ordered by file name.
    Any text after a script's last semicolon is also returned as a statement, which may be blank.

    Very large INSERT statements are split at row boundaries into several ``portion``s, with ``continues`` set on all
    but the first. This keeps the size of each output row independent of the statement length.
    """
    chunks_df = store(
        _scan(spark.read.text(list(locations), lineSep=SPLIT_MARKER), quoting)
    )
    resolved_df = chunks_df.join(
        store(_openings(chunks_df)), ["file", "split"]
    ).selectExpr(
        "script",
        "struct(split_no, stretch) AS place",
        "text",
        "cuts[state] AS cuts",
        "statements_before + before[state].statements + 1 AS statement_no",
        "portions_before + before[state].portions AS portion",
        "after[state].statements - before[state].statements AS ended",
    )
    # Each read of a binary column copies it, so bind the text to a lambda variable once.
    interior_expr = """transform(array(text), bound ->
        transform(slice(cuts, 2, size(cuts)), (cut, index) -> substr(bound, cuts[index] + 1, cut - cuts[index]))
    )[0]"""
    complete_df = resolved_df.selectExpr(
        "script",
        "statement_no",
        "portion",
        f"posexplode({interior_expr}) AS (index, text)",
    ).selectExpr(
        "script",
        "statement_no + index + 1 AS statement_no",
        "portion + index + 1 AS portion",
        "false AS continues",
        "text",
    )
    fragments_expr = """stack(2,
        statement_no, portion, false, substr(text, 1, zeroifnull(get(cuts, 0))),
        statement_no + ended, portion + size(cuts), ended < size(cuts), substr(text, zeroifnull(array_max(cuts)) + 1)
    ) AS (statement_no, portion, continues, text)"""
    fragments_df = resolved_df.selectExpr("script", "place", fragments_expr).withColumn(
        "text", F.col("text").cast("string")
    )
    reassembled_df = fragments_df.groupBy("script", "statement_no", "portion").agg(
        F.bool_or("continues").alias("continues"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
        ).alias("text"),
    )
    return complete_df.withColumn("text", F.col("text").cast("string")).unionByName(
        reassembled_df
    )


def _scan(records_df: DataFrame, quoting: Quoting) -> DataFrame:
    """Scan each split into chunks of ``text``, with arrays holding one entry per possible start state of the split.

    ``cuts`` holds boundary byte offsets. ``before`` and ``after`` hold the lexer state and the running counts of
    completed statements and portions.
    """
    chunk_bytes = STRETCH_BYTES
    gap_pattern = rf"(?:\s|{COMMENT})*+"
    statement_regex = re.compile(
        f"{quoting.closed_text}(;|{CLIENT_COMMAND})?".encode(), re.DOTALL
    )
    row_end_regex = re.compile(
        rf"(\)){gap_pattern},{gap_pattern}\(|{quoting.quoted}|{COMMENT}".encode(),
        re.DOTALL,
    )

    def find_boundaries(text: bytes, state: int) -> tuple[list[int], int, int]:
        """Return statement end offsets (or the first row end if none), the statement count and the next lexer state."""
        prefix = OPENING_DELIMITERS[state] + b" "
        text, ends = prefix + text, []
        while (match := statement_regex.match(text, ends[-1] if ends else 0))[1]:
            ends.append(match.end())
        row_ends = (
            row_match.end(1)
            for row_match in row_end_regex.finditer(text, 0, match.end())
            if row_match[1]
        )
        next_state = max(
            index
            for index, delimiter in enumerate(OPENING_DELIMITERS)
            if text.startswith(delimiter, match.end())
        )
        return (
            [offset - len(prefix) for offset in ends or islice(row_ends, 1)],
            len(ends),
            next_state,
        )

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, int], bytes]]:
        for batch in batches:
            start, chunk_ids = 0, pc.divide(
                pc.cumulative_sum(pc.binary_length(batch["value"])), chunk_bytes
            )
            run_ends = (
                pc.run_end_encode(array).run_ends.to_pylist()
                for array in (batch["file"], batch["split"], chunk_ids)
            )
            for end in sorted(set().union(*run_ends)):
                split_key = batch["file"][start].as_py(), batch["split"][start].as_py()
                yield split_key, b"".join(batch["value"][start:end].to_pylist())
                start = end

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split), chunks in groupby(
            iter_chunks(batches), key=lambda chunk: chunk[0]
        ):
            before = [(state, 0, 0) for state in range(len(OPENING_DELIMITERS))]
            for chunk_no, (_, text) in enumerate(chunks):
                text = text if split or chunk_no else text[len(SPLIT_MARKER) :]
                results_by_state = {
                    state: find_boundaries(text, state)
                    for state in {state for state, _, _ in before}
                }
                boundaries, after = [
                    results_by_state[state][0] for state, _, _ in before
                ], []
                for state, num_statements, num_portions in before:
                    offsets, num_completed, next_state = results_by_state[state]
                    after.append(
                        (
                            next_state,
                            num_statements + num_completed,
                            num_portions + len(offsets),
                        )
                    )
                yield pa.record_batch(
                    [
                        [value]
                        for value in (
                            file,
                            split,
                            chunk_no,
                            text,
                            boundaries,
                            before,
                            after,
                        )
                    ],
                    schema,
                )
                before = after

    progress_type = pa.list_(
        pa.struct(
            {"state": pa.int32(), "statements": pa.int64(), "portions": pa.int64()}
        )
    )
    schema = pa.schema(
        {
            "file": pa.string(),
            "split": pa.int64(),
            "stretch": pa.int32(),
            "text": pa.binary(),
        }
        | {
            "cuts": pa.list_(pa.list_(pa.int32())),
            "before": progress_type,
            "after": progress_type,
        }
    )
    prefixed_value = (
        F.concat(F.lit(SPLIT_MARKER), "value").cast("binary").alias("value")
    )
    input_df = records_df.select(
        F.expr("_metadata.file_path file"),
        F.expr("_metadata.file_block_start split"),
        prefixed_value,
    )
    return input_df.mapInArrow(scan_partition, from_arrow_schema(schema))


def _openings(chunks_df: DataFrame) -> DataFrame:
    """Resolve each split's ``script``, ``split_no``, start ``state`` and counts of preceding statements and portions."""

    def resolve_start_states(splits: pa.Table) -> pa.Table:
        state = 0
        num_statements = 0
        num_portions = 0
        rows = []
        sorted_splits = sorted(
            splits.to_pylist(),
            key=lambda split: (len(split["file"]), split["file"], split["split"]),
        )
        for split_no, split in enumerate(sorted_splits):
            after = split.pop("after")[state]
            start_fields = {
                "state": state,
                "statements_before": num_statements,
                "portions_before": num_portions,
            }
            rows.append(split | start_fields | {"split_no": split_no})
            state = after["state"]
            num_statements = num_statements + after["statements"]
            num_portions = num_portions + after["portions"]
        return pa.Table.from_pylist(rows)

    splits_df = chunks_df.groupBy("file", "split").agg(
        F.max_by("after", "stretch").alias("after")
    )
    by_script = splits_df.withColumn(
        "script", F.regexp_replace("file", r"/part-[0-9][^/]*\z", "")
    ).groupBy("script")
    bigint_cols = ("split", "state", "statements_before", "portions_before", "split_no")
    return by_script.applyInArrow(
        resolve_start_states,
        f"file string, script string, {' bigint, '.join(bigint_cols)} bigint",
    )
