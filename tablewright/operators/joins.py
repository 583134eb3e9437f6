"""Joins that Spark lacks, or whose built-in plans do not scale to skewed keys or large inputs.

Null keys never match. Joins that only test whether a match exists first deduplicate the right side's keys;
``unique=True`` skips that step for keys that are known to be unique.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_of
from tablewright.plans.lineage import materialize
from tablewright.plans.skew import prepare_for_skew_join

# One or more shared column names, or a mapping from left column names to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

# Maximum number of lookup keys to collect and push down to the scan as an IN filter.
MOST_LISTED_KEYS = 1_000
# Maximum number of 64-bit words in a Bloom filter. This caps its broadcast size regardless of the number of keys.
FILTER_WORDS = 2**19


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def semi_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, unique: bool = False
) -> DataFrame:
    """Return the rows that have a match in ``other``, like SQL ``EXISTS``."""
    return rows.join(*_prepare_distinct_join_keys(other, on, unique), "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, unique: bool = False
) -> DataFrame:
    """Return the rows that have no match in ``other``, like SQL ``NOT EXISTS``."""
    return rows.join(*_prepare_distinct_join_keys(other, on, unique), "left_anti")


def flag_matching(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag: str, unique: bool = False
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``other``, without duplicating rows."""
    keys, condition = _prepare_distinct_join_keys(other, on, unique)
    return (
        rows.join(keys, condition, "left")
        .withColumn(flag, F.isnotnull(keys.columns[0]))
        .drop(*keys.columns)
    )


def bloom_semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that have a match in ``other``, plus some false positives, without shuffling ``rows``.

    False positives are rare unless ``other`` has many millions of keys.
    """
    return rows.join(*_build_bloom_filter(rows, other, key), "left_semi")


def flag_matching_with_bloom(
    rows: DataFrame, other: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """``flag_matching`` for a unique key that few rows match. Scans ``rows`` twice, but shuffles only candidates."""
    bloom_filter, might_contain = _build_bloom_filter(rows, other, key)
    candidates = flag_matching(
        rows.join(bloom_filter, might_contain, "left_semi"),
        other,
        key,
        flag,
        unique=True,
    )
    return candidates.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti").withColumn(
            flag, F.lit(False)
        )
    )


def count_matching(
    rows: DataFrame, other: DataFrame, on: JoinKeys, count: str
) -> DataFrame:
    """Add a column with each row's number of matches in ``other``, without duplicating rows."""
    keys, condition = _prepare_join_keys(other, on)
    counts = prepare_for_skew_join(
        keys.groupBy(*keys.columns).agg(F.count("*").alias(count)), keys.columns
    )
    return rows.join(counts, condition, "left").fillna(0, [count]).drop(*keys.columns)


def not_in(
    rows: DataFrame, column: str, other: DataFrame, other_column: str
) -> DataFrame:
    """Return the rows whose value differs from every value in ``other``, with SQL ``NOT IN`` null semantics.

    A null on either side excludes the row, unless ``other`` is empty. Spark's own ``NOT IN`` broadcasts
    ``other`` regardless of size; this version uses an anti join and a scalar subquery instead.
    """
    # Null if other is empty, false if it contains a null, true otherwise.
    all_non_null = other.agg(F.bool_and(F.isnotnull(other_column))).scalar()
    passes_null_check = F.isnull(all_non_null) | (all_non_null & F.isnotnull(column))
    return anti_join(rows.where(passes_null_check), other, {column: other_column})


def lookup(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str], strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Look up rows by unique key, returning the matches and the distinct missing keys.

    In strict mode, a missing key raises ``KeyError``. Small key sets are pushed down to the scan, which enables row
    group skipping and, for a single-column key, bucket pruning.
    """
    keys = materialize(lookup_keys.select(*key).dropna().distinct())
    if len(collected_keys := keys.take(MOST_LISTED_KEYS + 1)) <= MOST_LISTED_KEYS:
        rows = rows.where(
            all_of(
                F.col(name).isin([row[name] for row in collected_keys]) for name in key
            )
        )
    missing = anti_join(keys, rows, key, unique=True)
    if strict and (example := missing.first()) is not None:
        raise KeyError(f"Not every key was found, for example {example.asDict()}")
    return semi_join(rows, keys, key, unique=True), missing


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all column names that the two sides share. Each shared column appears once in the result."""
    common_columns = [name for name in left.columns if name in right.columns]
    if not common_columns:
        raise ValueError(
            "A natural join of tables that share no column would pair every row with every other"
        )
    return (
        full_outer_join(left, right, common_columns)
        if how == "full"
        else left.join(right, common_columns, how)
    )


def full_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a full outer join that tolerates skewed and null keys. Key columns appear once, coalesced from both sides.

    Spark can neither split skewed partitions nor broadcast in a full outer join. It can in the three joins used here.
    """
    matched = left.join(right, list(keys))
    return union_all(
        [matched, anti_join(left, right, keys), anti_join(right, left, keys)]
    )


def natural_full_join_all(
    tables: Sequence[DataFrame], associativity: Literal["left", "right"] = "left"
) -> DataFrame:
    """Chain natural full outer joins over all tables, as ``(a, b), c`` or ``a, (b, c)``. The results can differ."""
    first, second, *rest = {"left": tables, "right": tables[::-1]}[associativity]
    joined = natural_join(first, second, "full")
    for table in rest:
        joined = natural_join(materialize(joined), table, "full")
    return joined.select(
        *dict.fromkeys(name for table in tables for name in table.columns)
    )


def left_join_on_any(
    rows: DataFrame, key: str, other: DataFrame, other_keys: Sequence[str]
) -> DataFrame:
    """Left join where ``key`` equals any of ``other_keys``. A pair that matches on several keys appears once.

    An ``OR`` condition would force a nested loop join. Matched and unmatched rows are computed separately,
    because Spark cannot split a skewed key on the right side of a left join.
    """
    exploded = other.withColumn(
        "_any", F.explode(F.array_distinct(F.array(*other_keys)))
    )
    matched = rows.join(exploded, F.col(key) == F.col("_any")).drop("_any")
    return union_all([matched, anti_join(rows, exploded, {key: "_any"})])


def _build_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the keys in ``other`` (three bits per key) and its membership condition."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (46, 52, 58)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bits = reduce(lambda left, right: left.bitwiseOR(right), masks)
    words = other.groupBy(word_index.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    return F.broadcast(words), (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseOR(bits) == F.col("_bits")
    )


def _prepare_join_keys(other: DataFrame, on: JoinKeys) -> tuple[DataFrame, Column]:
    """Return the key columns of ``other``, aliased to avoid name collisions, and the join condition."""
    key_mapping = (
        on
        if isinstance(on, Mapping)
        else {name: name for name in ([on] if isinstance(on, str) else on)}
    )
    keys = other.selectExpr(
        *(
            f"`{right_col}` AS `_key_{left_col}`"
            for left_col, right_col in key_mapping.items()
        )
    )
    return keys, all_of(
        F.expr(f"`{left_col}` = `_key_{left_col}`") for left_col in key_mapping
    )


def _prepare_distinct_join_keys(
    other: DataFrame, on: JoinKeys, unique: bool
) -> tuple[DataFrame, Column]:
    keys, condition = _prepare_join_keys(other, on)
    return (
        keys if unique else prepare_for_skew_join(keys.distinct(), keys.columns)
    ), condition
