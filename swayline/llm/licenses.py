"""License detection using an exact set-containment join between text blocks and templates.

A block is a sentence, which may span several lines. It matches a template if it contains enough of
the template's distinct tokens, in any order. Tokens are ranked by the number of blocks in the
corpus that contain them, rarest first. Lossless length, prefix and positional filters (Xiao et al.,
2008) then prune the pairs to verify: the block must be long enough, its prefix must share a token
with the template's prefix, and enough tokens must remain after the shared one.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.llm.license_notices import PHRASES, TEMPLATES
from swayline.llm.tables import literal_table, checkpoint_table, checkpoint_and_clean_up
from swayline.llm.text import ascii_lower, indices, let, text_or_empty, words
from swayline.operators.lookup import LookupTable

# Matches runs of digits, lowercase letters and non-ASCII characters.
TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END_PATTERN = r"[.!?]\s|\n[ \t\r]*\n"


@dataclass(frozen=True)
class _Template:
    label: str
    tokens: frozenset[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.9,
) -> DataFrame:
    """Label each row using exact matches of `phrases` and containment matches of `templates`.

    Returns these columns, along with doc_id and n_words:

    - n_base: the number of phrase matches.
    - first_word, last_word: the zero-based start of the first and last phrase match, or null.
    - base_labels: the labels of the matched phrases.
    - labels: the labels of the matched phrases and templates.
    - score: the highest containment of any template match, or 0.
    - matches: each (block, label, containment) that meets the threshold.

    If two templates match a block and one's tokens are a strict superset of the other's, only the
    more specific template contributes its label.

    Null text is treated as empty. Rows are scanned independently, even if they share a doc_id.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must lie in (0, 1]")
    threshold = Fraction(containment).limit_denominator(1_000_000)
    token_sets = [
        _Template(label, tokens, math.ceil(threshold * len(tokens)))
        for label, texts in templates.items()
        for text in texts
        if (tokens := frozenset(_tokenize(text)))
    ]
    if not token_sets or not phrases or not all(map(_tokenize, phrases)):
        raise ValueError("a scan needs templates and phrases with words")
    return checkpoint_and_clean_up(
        docs.sparkSession, lambda: _scan(docs, token_sets, phrases)
    )


def _scan(
    docs: DataFrame, templates: list[_Template], phrases: Mapping[str, str]
) -> DataFrame:
    sentences = F.split(ascii_lower(text_or_empty()), BLOCK_END_PATTERN)
    tokenized = docs.select(
        "doc_id",
        F.transform(sentences, lambda s: words(s, TOKEN_PATTERN)).alias("parts"),
    )
    n_words = F.aggregate(
        "parts", F.lit(0).cast("long"), lambda acc, part: acc + F.size(part)
    )
    scanned = checkpoint_table(
        tokenized.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            n_words.alias("n_words"),
            let(
                F.flatten("parts"),
                lambda tokens: _find_phrase_positions(tokens, phrases),
            ).alias("base"),
            _extract_candidate_blocks(F.col("parts"), templates).alias("blocks"),
        )
    )
    matches = _containment_join(scanned.select("row", F.inline("blocks")), templates)
    labelled = scanned.drop("blocks").join(
        _aggregate_matches_by_row(matches), "row", "left"
    )
    base_labels = F.col("base.label")
    return labelled.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(F.concat(base_labels, F.coalesce("labels", F.array()))).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _find_phrase_positions(tokens: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        search_length = F.when(
            F.array_contains(tokens, phrase[-1]), F.size(tokens)
        ).otherwise(0)
        starts = F.filter(
            indices(search_length),
            lambda pos: F.slice(tokens, pos + 1, len(phrase)) == F.lit(phrase),
        )
        label_column = F.lit(label).alias("label")
        return F.transform(
            starts, lambda start: F.struct(start.alias("start"), label_column)
        )

    return F.concat(
        *(
            find_occurrences(_tokenize(phrase), label)
            for phrase, label in phrases.items()
        )
    )


def _extract_candidate_blocks(sentences: Column, templates: list[_Template]) -> Column:
    """Reduce each block to its index and distinct template tokens; drop any too short to match."""
    vocabulary = sorted(frozenset().union(*(template.tokens for template in templates)))
    min_overlap = min(template.needed for template in templates)

    def build_block(tokens: Column, index: Column) -> Column:
        relevant_tokens = F.array_distinct(
            F.filter(tokens, lambda token: token.isin(vocabulary))
        )
        return F.struct(index.alias("block"), relevant_tokens.alias("tokens"))

    return F.filter(
        F.transform(sentences, build_block),
        lambda block: F.size(block.tokens) >= min_overlap,
    )


def _containment_join(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    """Return exactly one row per matching (block, template) pair."""
    ranks = _rank_words_by_frequency(blocks, templates)
    # Spark map lookups are linear scans, so put the most frequent tokens first.
    rank_map = F.from_json(
        F.lit(json.dumps(dict(reversed(ranks.items())))), "map<string, int>"
    )
    sorted_ranks = F.sort_array(F.transform("tokens", lambda token: rank_map[token]))
    ranked = blocks.select(
        "row", "block", F.explode(F.array(sorted_ranks)).alias("ranks")
    )
    min_overlap = min(template.needed for template in templates)
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    probes = ranked.select("*", F.posexplode(prefix).alias("place", "rank"))

    entries = literal_table(
        blocks.sparkSession, _build_prefix_index(templates, ranks), _INDEX_FIELDS
    )
    by_rank = entries.groupBy("rank").agg(F.collect_list("template").alias("templates"))
    joined = LookupTable(by_rank, ["rank"]).join_in_one_pass(probes)
    pairs = joined.select(*probes.columns, F.inline("templates"))
    size = F.size("ranks")
    required_overlap = F.col("needed")
    candidates = pairs.filter(size >= required_overlap).filter(
        size - F.col("place") >= required_overlap
    )

    intersection = F.array_intersect("ranks", "template_ranks")
    is_first_shared_token = F.array_min(intersection) == F.col("rank")
    matches = candidates.filter(
        is_first_shared_token & (F.size(intersection) >= required_overlap)
    )
    return matches.withColumn(
        "containment", F.size(intersection) / F.size("template_ranks")
    )


def _rank_words_by_frequency(
    blocks: DataFrame, templates: list[_Template]
) -> dict[str, int]:
    """Rank template tokens by block frequency, rarest first. Only their counts are collected."""
    counts_df = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    counts = dict(counts_df.collect())
    vocabulary = frozenset().union(*(template.tokens for template in templates))
    rarest_first = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    return {token: rank for rank, token in enumerate(rarest_first)}


_INDEX_FIELDS = (
    "rank: int, template: struct<"
    "number: int, label: string, needed: int, template_ranks: array<int>, wider: array<int>>"
)


def _build_prefix_index(
    templates: list[_Template], ranks: Mapping[str, int]
) -> list[dict]:
    """Build an inverted index from prefix token ranks to templates.

    A template's prefix is one token longer than the number of tokens a match may be missing.
    """
    entries = []
    for template_id, template in enumerate(templates):
        sorted_ranks = sorted(ranks[token] for token in template.tokens)
        details = {
            "number": template_id,
            "label": template.label,
            "needed": template.needed,
            "template_ranks": sorted_ranks,
            "wider": [
                i for i, other in enumerate(templates) if other.tokens > template.tokens
            ],
        }
        prefix = sorted_ranks[: len(sorted_ranks) - template.needed + 1]
        entries += [{"rank": rank, "template": details} for rank in prefix]
    return entries


def _aggregate_matches_by_row(matches: DataFrame) -> DataFrame:
    match = F.struct("block", "label", "containment").alias("match")
    collected = F.collect_list(F.struct("number", "wider", match)).alias("found")
    per_block = matches.repartition("row").groupBy("row", "block").agg(collected)
    most_specific = F.filter(
        "found", lambda entry: ~F.arrays_overlap(entry.wider, F.col("found.number"))
    )
    return per_block.groupBy("row").agg(
        F.flatten(F.collect_set(most_specific["match"]["label"])).alias("labels"),
        F.sort_array(F.flatten(F.collect_list("found.match"))).alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(TOKEN_PATTERN, text.encode().lower().decode())


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
