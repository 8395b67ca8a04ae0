"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

Only built-in functions and Spark's FP-growth are used. Both kinds of rules are matched with an
equi-join: listed rules on the URL's host suffixes, mined rules through an inverted index keyed by
each rule's rarest token.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from layered_mart.llm.columns import unique_column_name, with_struct_fields
from layered_mart.operators.lookup import join_lookup
from layered_mart.storage.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class MiningThresholds:
    """Support and confidence thresholds that a token itemset must meet to become a rule.

    The unwanted URLs it matches must number at least ``min_count``, ``min_support`` of all labelled URLs,
    and ``min_confidence`` of the labelled URLs it matches. FP-growth enumerates every subset of a repeated
    basket, so it only receives baskets of up to ``basket_tokens`` tokens; longer ones use a level-wise
    search. That limit only affects performance, not which rules are found.
    """

    min_count: int = 5
    min_support: float = 0.001
    min_confidence: float = 0.8
    basket_tokens: int = 10


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (host, path, verdict) rules. Prefer reading large lists from files."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rule_structs.cast(
                "array<struct<host: string, path: string, verdict: string>>"
            )
        )
    )


def mine_rules(
    labelled_df: DataFrame, thresholds: MiningThresholds = MiningThresholds()
) -> DataFrame:
    """Mine the ``url`` token itemsets that predict the boolean ``unwanted`` label, using all labelled rows.

    Returns every minimal itemset (one containing no other rule) that meets ``thresholds``: the sorted
    ``combination``, its rarest token as ``anchor``, its ``support`` (unwanted URL count) and ``confidence``.
    Rows with a null label are ignored, duplicate rows each count, and empty input yields no rules.
    """
    examples = labelled_df.filter("unwanted IS NOT NULL").select(
        url_tokens(col("url")).alias("tokens"), "unwanted"
    )
    with ScratchSpace(labelled_df.sparkSession) as scratch:
        examples = scratch.stage(
            examples.withColumn("example", monotonically_increasing_id())
        )
        min_count = max(
            thresholds.min_count, math.ceil(thresholds.min_support * examples.count), 1
        )
        occurrences = examples.rows.select(
            "example", "unwanted", explode("tokens").alias("token")
        )
        tokens = scratch.stage(
            _compute_support_and_confidence(occurrences, "token").filter(
                f"support >= {min_count}"
            )
        ).rows
        miner = _RuleMiner(
            scratch,
            examples.rows,
            tokens,
            min_count,
            col("confidence") >= thresholds.min_confidence,
        )
        rules = miner.rules(occurrences.filter("unwanted"), thresholds.basket_tokens)
        supersets = _match_mined_rules(
            rules.selectExpr("combination AS tokens"), rules
        ).filter("size(combination) < size(tokens)")
        return materialize(
            rules.join(
                supersets.selectExpr("tokens AS combination"),
                "combination",
                "left_anti",
            )
        ).rows


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    A listed rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest match determines the verdict, and block wins ties. If no
    listed rule matches, a URL is blocked when it contains all tokens of a mined rule; ``mined_rule``
    holds the highest-confidence match. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Listed rules with a null field are ignored.
    """
    url = coalesce("url", lit(""))
    urls = pages.select(url.alias("url")).distinct()
    mined_matches = _match_mined_rules(
        urls.withColumn("tokens", url_tokens(col("url"))), mined_rules
    ).selectExpr(
        "url",
        "struct(confidence, support, array_join(combination, ' ') AS name) AS mined",
    )
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        mined_matches, allowMissingColumns=True
    )
    matches = materialize(
        matches.groupBy("url").agg(
            F.max("listed").alias("listed"), F.max("mined").alias("mined")
        )
    ).rows
    joined = join_lookup(
        pages.select(url.alias("url"), struct("*").alias("row")), matches, ["url"]
    )
    verdict = coalesce("listed.verdict", when(col("mined").isNull(), ALLOW), lit(BLOCK))
    classification = struct(
        _extract_host(url).alias("host"),
        _path(url).alias("path"),
        col("listed.name").alias("rule"),
        col("mined.name").alias("mined_rule"),
        verdict.alias("verdict"),
    )
    temp_col = unique_column_name(pages, "judgement")
    return with_struct_fields(
        joined.select("row.*", classification.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def url_tokens(url: Column) -> Column:
    """Extract distinct lowercase tokens from a URL's host, path and query, prefixed by component, e.g. ``host:shop``."""

    def tokenize(component: str, group_index: int) -> Column:
        text = lower(
            regexp_extract(coalesce(url, lit("")), _HOST_PATH_QUERY, group_index)
        )
        words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def _extract_host(url: Column) -> Column:
    return translate(
        regexp_extract(url, _HOST_PATH_QUERY, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _path(url: Column) -> Column:
    return regexp_extract(url, _HOST_PATH_QUERY, 2)


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join each URL to its matching listed rules.

    Joins first on host suffixes, up to the maximum label count of any rule, then on path prefixes of
    only the lengths used by that host's rules. A URL is never compared with the remaining rules.
    """
    grouped_rules = (
        listed_rules.select(col("host").alias("suffix"), "path", "verdict")
        .dropna()
        .groupBy("suffix", "path")
    )
    max_labels = F.max(size(split("suffix", r"\.")))
    rules = materialize(
        grouped_rules.agg(F.max("verdict").alias("verdict")), labels=max_labels
    )
    hosts = rules.rows.groupBy("suffix").agg(
        collect_set(length("path")).alias("lengths")
    )
    suffixes_sql = f"transform(sequence(1, {rules.figures['labels'] or 1}), labels -> substring_index(host, '.', -labels))"
    candidates = urls.withColumn("host", _extract_host(col("url")))
    candidates = candidates.selectExpr(
        "url", f"explode(array_distinct({suffixes_sql})) AS suffix"
    )
    host_matches = join_lookup(candidates, hosts, ["suffix"], "inner").withColumn(
        "length", explode("lengths")
    )
    prefixes = host_matches.select(
        "url", "suffix", left(_path(col("url")), "length").alias("path")
    )
    return join_lookup(prefixes, rules.rows, ["suffix", "path"], "inner").selectExpr(
        "url",
        "struct(length(suffix || path) AS length, verdict, suffix || path AS name) AS listed",
    )


def _compute_support_and_confidence(df: DataFrame, *group_cols: str) -> DataFrame:
    counts = df.groupBy(*group_cols).agg(
        count_if("unwanted").alias("support"), count("*").alias("urls")
    )
    return counts.withColumn("confidence", expr("support / urls"))


@dataclass(frozen=True)
class _RuleMiner:
    """Generates candidate itemsets from the frequent ``tokens`` and scores them against all ``examples``."""

    scratch: ScratchSpace
    examples: DataFrame
    tokens: DataFrame
    least_support: int
    is_rule: Column

    def rules(self, unwanted_occurrences: DataFrame, max_basket_size: int) -> DataFrame:
        """Return all minimal rules and some non-minimal ones. Single-token rules are excluded from the baskets."""
        is_short = size("basket") <= max_basket_size
        baskets = _build_baskets(
            unwanted_occurrences, self.tokens.filter(~self.is_rule)
        )
        baskets = self.scratch.stage(baskets, short=count_if(is_short))
        singletons = self.tokens.withColumn(
            "combination", array("token")
        ).withColumnRenamed("token", "anchor")
        scored_dfs = [singletons]
        short_count = baskets.figures["short"]
        if short_count:
            scored_dfs.append(
                self._frequent(baskets.rows.filter(is_short), short_count)
            )
        if short_count < baskets.count:
            scored_dfs.extend(self._grown(singletons, baskets.rows.filter(~is_short)))
        rules = reduce(DataFrame.unionByName, scored_dfs).filter(self.is_rule)
        return self.scratch.stage(
            rules.select("combination", "anchor", "support", "confidence").distinct()
        ).rows

    def _frequent(self, baskets: DataFrame, basket_count: int) -> DataFrame:
        """Use FP-growth to find the multi-token itemsets that reach minimum support in these baskets alone."""
        fp_growth = FPGrowth(
            itemsCol="basket",
            minSupport=min((self.least_support - 0.5) / basket_count, 1.0),
            numPartitions=int(
                baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ),
        )
        return self._supported(
            fp_growth.fit(baskets).freqItemsets.filter("size(items) > 1")
        )

    def _grown(self, singletons: DataFrame, baskets: DataFrame) -> Iterator[DataFrame]:
        """Yield frequent itemsets that occur in any of these baskets level-wise, adding one token per iteration.

        An itemset is not extended once it is a rule. It is pruned if its last token removes no false
        positives, since any rule extending it would also be a rule without that token.
        """
        baskets = baskets.selectExpr("sort_array(basket) AS tokens").distinct()
        level = singletons
        next_tokens_sql = "filter(tokens, token -> token > array_max(combination))"
        extend_sql = f"explode(transform({next_tokens_sql}, token -> combination || array(token))) AS items"
        while not (prefixes := level.filter(~self.is_rule)).isEmpty():
            candidates = (
                _match_mined_rules(baskets, prefixes.select("combination", "anchor"))
                .selectExpr(extend_sql)
                .distinct()
            )
            extended = self._supported(candidates).selectExpr(
                "*", "slice(combination, 1, size(combination) - 1) AS stem"
            )
            false_positives = prefixes.selectExpr(
                "combination AS stem", "urls - support AS misjudged"
            )
            improved = extended.join(false_positives, "stem").filter(
                "urls - support < misjudged"
            )
            level = self.scratch.stage(improved.drop("stem", "misjudged")).rows
            yield level

    def _supported(self, itemsets: DataFrame) -> DataFrame:
        candidates = self.scratch.stage(
            _assign_anchor_tokens(itemsets, self.tokens)
        ).rows
        scored = _compute_support_and_confidence(
            _match_mined_rules(self.examples, candidates), "combination", "anchor"
        )
        return scored.filter(col("support") >= self.least_support)


def _build_baskets(occurrences: DataFrame, tokens: DataFrame) -> DataFrame:
    """Collect each example's tokens into a basket, keeping only those in ``tokens``."""
    frequent = join_lookup(occurrences, tokens.select("token"), ["token"], "inner")
    return (
        frequent.groupBy("example")
        .agg(collect_list("token").alias("basket"))
        .drop("example")
    )


def _assign_anchor_tokens(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    exploded = itemsets.select(
        sort_array("items").alias("combination"), explode("items").alias("token")
    )
    rarest_token = F.min(struct("urls", "token"))["token"]
    return (
        exploded.join(tokens, "token")
        .groupBy("combination")
        .agg(rarest_token.alias("anchor"))
    )


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose itemset is a subset of its ``tokens``, using an inverted index on the anchors."""
    postings = collect_list(struct(*rules.columns)).alias("postings")
    inverted_index = rules.groupBy(col("anchor").alias("token")).agg(postings)
    candidates = join_lookup(
        df.withColumn("token", explode("tokens")), inverted_index, ["token"], "inner"
    )
    matching_rules_sql = "filter(postings, rule -> forall(rule.combination, member -> array_contains(tokens, member)))"
    return candidates.selectExpr(*df.columns, f"inline({matching_rules_sql})")
