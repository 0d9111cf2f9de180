"""Allow or block pages by a few site rules and a blocklist of any size, using native expressions.

A Bloom filter built from the blocklist rules out nearly all unlisted pages map-side. Only the
candidate matches go through an exact hash join with the blocklist, which removes false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from carelake.llm.bloom import BlockedBloomFilter
from carelake.llm.columns import temp_column_name, with_struct_fields
from carelake.llm.urls import canonical_url, extract_host, extract_path
from carelake.operators.skew import Lookup
from carelake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    url: str = "url",
    max_filter_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add `host`, `path`, `canonical_url`, `listed`, `rule` and `verdict` columns to each page.

    `listed` is true if a blocklist URL has the same canonical form. `rule` names the longest
    matching rule, if any; ties go to block rules, then to the longer host. `verdict` comes from
    that rule. If no rule matches, the page is blocked only if it is listed.

    URLs that are null or have no host are never listed, and are ignored in the blocklist.
    Duplicate pages are preserved, while the blocklist is deduplicated.
    """
    url_parts = struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    blocked_urls = (
        blocklist.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    flagged_df = _with_blocklist_flag(
        with_struct_fields(pages.drop("listed"), url_parts),
        blocked_urls,
        max_filter_bytes,
    )
    return with_struct_fields(flagged_df, _evaluate_rules(rules))


def _with_blocklist_flag(
    pages: DataFrame, blocked_urls: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Add the `listed` flag. Candidate URLs are deduplicated first, so each is joined only once."""
    blocked_urls = materialize(blocked_urls)
    candidate_col = temp_column_name("possible")
    bloom = BlockedBloomFilter.of(
        blocked_urls, "canonical_url", max_bytes=max_filter_bytes
    )
    probed_df = bloom.test(pages, "canonical_url", candidate_col)
    candidate_pages = probed_df.filter(candidate_col).drop(candidate_col)
    candidate_urls = candidate_pages.select("canonical_url").distinct()
    matched_urls = candidate_urls.join(
        blocked_urls.hint("shuffle_hash"), "canonical_url"
    )
    listed_lookup = Lookup(
        matched_urls.withColumn("listed", lit(True)), "canonical_url"
    )
    verified_df = listed_lookup.attach_to(candidate_pages, "left").withColumn(
        "listed", isnotnull("listed")
    )
    unlisted_df = probed_df.filter(~col(candidate_col)).withColumnRenamed(
        candidate_col, "listed"
    )
    return unlisted_df.unionByName(verified_df)


def _evaluate_rules(rules: Sequence[Rule]) -> Column:
    def build_result(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    def matches_rule(rule: Rule) -> Column:
        host, path = col("host"), col("path")
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )

    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, -len(r.host))
    )
    rule_results = (
        when(matches_rule(rule), build_result(rule.name, lit(rule.verdict)))
        for rule in ranked_rules
    )
    return coalesce(
        *rule_results, build_result(None, when(col("listed"), BLOCK).otherwise(ALLOW))
    )
