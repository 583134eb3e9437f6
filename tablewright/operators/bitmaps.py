"""Find pairs of members that co-occur in a set, without generating a duplicate pair for every shared set.

Members are indexed so that those in the same set are close together, and each set is stored as bitmap blocks. A
member's co-occurring members are then the union of its sets' blocks, which takes one row per block instead of per bit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import number_rows
from tablewright.plans.lineage import store
from tablewright.plans.skew import spread

WORD_BITS, BLOCK_WORDS = 64, 8
# For sets sparser than this, it is cheaper to enumerate member pairs directly.
MIN_MEMBERS_PER_BLOCK = 4


class BitmapSets:
    """Bitmaps of the dense sets, listed in ``set_ids``. Expects distinct ``set_id``, ``member`` rows with set ``size``."""

    def __init__(self, memberships: DataFrame):
        largest_sets = memberships.groupBy("member").agg(
            F.max(F.struct("size", "set_id")).alias("largest_set")
        )
        self._numbers = number_rows(
            largest_sets, ["largest_set", "member"], "number"
        ).select("member", "number")
        word_idx = f"number div {WORD_BITS}"
        bit_mask = f"shiftleft(1L, int(number % {WORD_BITS}))"
        words = [
            F.expr(f"bit_or(IF({word_idx} % {BLOCK_WORDS} = {i}, {bit_mask}, 0))")
            for i in range(BLOCK_WORDS)
        ]
        indexed = memberships.join(self._numbers, "member").withColumn(
            "block", F.expr(f"{word_idx} div {BLOCK_WORDS}")
        )
        blocks = store(
            indexed.groupBy("set_id", "size", "block").agg(
                F.array(*words).alias("bits")
            )
        )

        is_dense = F.col("size") >= MIN_MEMBERS_PER_BLOCK * F.col("count")
        self.set_ids = store(
            blocks.groupBy("set_id", "size").count().where(is_dense).select("set_id")
        )
        self._blocks = blocks.join(self.set_ids, "set_id", "left_semi").drop("size")

    def pairs(self) -> DataFrame:
        """Return the distinct unordered pairs (``one``, ``other``) of different members that share a dense set."""
        left_blocks = spread(
            self._blocks.toDF("set_id", "own_block", "own_bits"), "set_id", "own_block"
        )
        # Deduplicate block pairs across sets, since identical block pairs produce the same member pairs.
        block_pairs = (
            left_blocks.join(self._blocks, "set_id")
            .where("own_block <= block")
            .drop("set_id")
            .distinct()
        )
        member_blocks = _explode_members(
            spread(block_pairs, "bits", "own_bits", "own_block", "block"),
            "own_block",
            "own_bits",
            "one",
        )
        bitmap_union = F.array(
            *(F.bit_or(F.col("bits")[i]) for i in range(BLOCK_WORDS))
        )
        merged_blocks = member_blocks.groupBy("one", "block").agg(
            bitmap_union.alias("bits")
        )
        pairs = _explode_members(
            spread(merged_blocks, "block", "one"), "block", "bits", "other"
        ).where("one < other")
        for member_col in ("one", "other"):
            joined = pairs.join(self._numbers, F.col(member_col) == F.col("number"))
            pairs = joined.withColumn(member_col, F.col("member")).select(
                "one", "other"
            )
        return pairs


def _explode_members(
    df: DataFrame, block_col: str, bits_col: str, output_col: str
) -> DataFrame:
    """Explode blocks into member indexes in ``output_col``, scanning each word only from lowest to highest set bit."""
    words = df.select("*", F.posexplode(bits_col).alias("place", "word")).where(
        "word != 0"
    )
    low_bit = "length(bin(word)) - length(trim(TRAILING '0' FROM bin(word)))"
    high_bit = "length(bin(word)) - 1"
    members = words.selectExpr(
        "*", f"explode(sequence({low_bit}, {high_bit})) AS bit"
    ).where("getbit(word, bit) = 1")
    index_expr = (
        f"({block_col} * {BLOCK_WORDS} + place) * {WORD_BITS} + bit AS {output_col}"
    )
    return members.selectExpr(*df.drop(block_col, bits_col).columns, index_expr)
