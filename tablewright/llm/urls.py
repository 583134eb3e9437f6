"""URL-based page filtering: allow and block rules first, then gradient-boosted trees on URL features.

Uses only built-in Spark functions. The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of
the URL, with ASCII letters lowercased. The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is
null or has no ``://``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.boosting import GradientBoosting, TreeEnsemble
from tablewright.llm.corpus import ascii_lower
from tablewright.plans.lineage import store, temporary_snapshots

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Compute statistics for host suffixes of one and two domain labels.
SUFFIX_LABELS = (1, 2)
# Pseudocount that smooths each suffix's block rate toward the global block rate.
SMOOTHING = 20
# Hosts are hashed into folds. Each URL uses only out-of-fold statistics to prevent target leakage.
NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_matching_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the longest matching ``rule`` with its ``rule_verdict``.

    Both rule columns are null if no rule matches. Ties go to the rule with the longer host, then to a block rule.
    """
    host, path = F.col("host"), F.col("path")
    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.verdict).alias("rule_verdict"),
            ),
        )
        for rule in by_precedence
    )
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, rule_verdict: string>")
    )
    parsed = pages.select("page_id", "url").withColumns(_parts())
    return parsed.withColumn("winner", best_match).select(
        "page_id", "url", "host", "path", "winner.*"
    )


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted URL classifier and the host suffix statistics it uses as features."""

    forest: TreeEnsemble
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        max_examples: int = 200_000,
        boosting: GradientBoosting = GradientBoosting(),
    ) -> UrlModel:
        """Train on rows with ``url`` and ``label`` (1 for blocked, 0 for allowed). Other labels are skipped.

        Suffix statistics use all rows. The trees are fitted on the ``max_examples`` distinct rows with the lowest
        URL hashes.
        """
        valid_df = labelled.where(F.col("label").isin(0, 1)).select(
            "url", F.col("label").cast("int").alias("label")
        )
        exploded_suffixes = F.posexplode(
            F.array(*map(_host_suffix, SUFFIX_LABELS))
        ).alias("level", "suffix")
        out_of_fold = [F.col("fold") != fold for fold in range(NUM_FOLDS)]
        by_suffix = valid_df.select(
            "label", _fold_id().alias("fold"), exploded_suffixes
        ).groupBy("level", "suffix")
        counts = by_suffix.agg(
            F.array(*map(F.count_if, out_of_fold)).alias("urls"),
            F.array(
                *(
                    F.count_if(condition & (F.col("label") == 1))
                    for condition in out_of_fold
                )
            ).alias("blocked"),
        )
        suffix_stats, (num_urls, num_blocked) = (
            store(counts),
            valid_df.agg(F.count("*"), F.count_if(F.col("label") == 1)).first(),
        )
        blocked_share = (num_blocked + 1) / (num_urls + 2)

        sample = (
            valid_df.distinct()
            .orderBy(F.xxhash64("url"), "url", "label")
            .limit(max_examples)
        )
        with temporary_snapshots():
            examples = store(_with_features(sample, suffix_stats, blocked_share))
            forest = boosting.fit(
                examples,
                [name for name in examples.columns if name not in sample.columns],
            )
        return cls(forest, suffix_stats, blocked_share)

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each row's ``url`` should be blocked."""
        packed = df.select(F.struct("*").alias("row"), "url")
        features_df = _with_features(packed, self.suffixes, self.blocked_share)
        scored = features_df.withColumn("score", self.forest.probability())
        return scored.select(
            F.col("row").withField("score", F.col("score")).alias("row")
        ).select("row.*")


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, block_from: float = 0.8
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for each input row.

    If no rule matches, a page is blocked when its score is at least ``block_from``. Null, empty and malformed URLs
    match no rule but are still scored, and there is no URL length limit. Rows are classified independently, regardless
    of their ids, and extra columns are ignored. Empty input produces an empty result.
    """
    model_verdict = F.when(F.col("score") >= block_from, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("rule_verdict", model_verdict).alias("verdict")
    return model.with_score(with_matching_rule(pages, rules)).select(
        "page_id", "host", "path", "rule", verdict, "score"
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATTERN, group)


def _parts() -> dict[str, Column]:
    return {"host": ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}


def _host_suffix(labels: int) -> Column:
    return F.substring_index(_parts()["host"], ".", -labels)


def _fold_id() -> Column:
    return F.pmod(F.crc32(_parts()["host"]), NUM_FOLDS).cast("int")


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, blocked_share: float
) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = _extract_url_part(1)
    path = _extract_url_part(2)
    query = _extract_url_part(3)
    length = F.greatest(F.length(url), F.lit(1))

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def add_entropy_term(entropy: Column, character: Column) -> Column:
        probability = (F.length(url) - F.length(F.replace(url, character))) / length
        return entropy - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(url, F.lit("(?s)."), 0))
    lexical_features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_labels": count_matches(host, r"[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / length,
        "entropy": F.aggregate(characters, F.lit(0.0), add_entropy_term),
        "parameters": count_matches(query, "[^&]+"),
    }
    df = df.withColumns(
        {name: value.cast("double") for name, value in lexical_features.items()}
    )
    for level, labels in enumerate(SUFFIX_LABELS):
        num_urls, num_blocked = (
            F.zeroifnull(F.col(name)[_fold_id()]) for name in ("urls", "blocked")
        )
        suffix_features = {
            f"suffix_{labels}_urls": F.log1p(num_urls),
            f"suffix_{labels}_blocked": (num_blocked + SMOOTHING * blocked_share)
            / (num_urls + SMOOTHING),
        }
        joined = df.join(
            suffix_stats.where(F.col("level") == level),
            _host_suffix(labels) == F.col("suffix"),
            "left",
        )
        df = joined.withColumns(suffix_features).drop(*suffix_stats.columns)
    return df
