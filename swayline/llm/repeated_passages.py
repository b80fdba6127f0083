"""Remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by the
same offset, smaller than the period. Two copies of a window therefore share an aligned anchor: a
shorter n-gram that starts at a cover position in both. Only anchors are hashed across the whole
corpus, about a fifth of all positions for 50-word windows. Each shared anchor is then extended in
both directions to the windows that contain it, and those windows are compared by 128-bit hash.

Duplicates are never compared pairwise. Each batch within a task resolves its duplicates locally and
emits a single row under their hash, so a passage can occur in any fraction of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.llm.batches import (
    Columns,
    EncodedWords,
    group_start_mask,
    expand_group_indices,
    lists,
    map_texts,
    splitmix64,
)
from swayline.llm.tables import (
    join_on_row_key,
    pack_with_row_key,
    row_key,
    checkpoint_and_clean_up,
)
from swayline.llm.text import (
    WORD_PATTERN,
    count_matches,
    let,
    merge_spans,
    text_or_empty,
    words,
)

# Singer perfect difference sets, the smallest possible covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_POSTINGS_SCHEMA = "hash long, check long, doc_id long, content long, starts array<int>, matched boolean"
_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


def find_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return doc_id, n_words, n_removed, the removed word `spans` and remaining `text` per row.

    A word is removed if it lies in a window of `window_words` words that also occurs in a document
    with a smaller doc_id. Words are split on ASCII whitespace and compared exactly. Spans are
    zero-based, end-exclusive word offsets. Remaining words keep their trailing whitespace.

    A null text has no words and stays null. Rows with the same doc_id are not deduplicated against
    each other. A row with a null doc_id is left unchanged and does not affect other rows.
    """
    with_spans = _with_repeated_spans(docs, window_words).select(
        "doc.doc_id", "doc.text", "spans"
    )
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return with_spans.select(
        "doc_id",
        count_matches(text_or_empty(), WORD_PATTERN).alias("n_words"),
        n_removed.alias("n_removed"),
        spans.alias("spans"),
        _remove_spans(F.col("text"), F.col("spans")).alias("text"),
    )


def cut_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from each row's text.

    Rows with all their words removed are dropped. If there is an `n_chars` column, it is recomputed
    for modified rows. All other columns are unchanged.
    """
    has_spans = F.isnotnull("spans")
    remaining_text = _remove_spans(F.col("doc.text"), F.col("spans"))
    # Use a generator rather than a filter: predicate pushdown would evaluate the span removal twice.
    retained_text = F.explode(
        F.filter(F.array(remaining_text), lambda text: ~has_spans | (text != ""))
    )
    cleaned = _with_repeated_spans(docs, window_words).select(
        "doc", "spans", retained_text.alias("left")
    )
    doc = F.col("doc").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        new_n_chars = F.length("left").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(has_spans, new_n_chars).otherwise(F.col("doc.n_chars"))
        )
    return cleaned.select(doc.alias("doc")).select("doc.*")


def _with_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    spans = checkpoint_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_spans(docs, window)
    )
    return join_on_row_key(pack_with_row_key(docs), spans, "left")


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(window * 2 // 3, 1)
    )
    texts = docs.filter(F.isnotnull("doc_id")).select(row_key(), "text")
    by_hash = Window.partitionBy("hash", "check")

    anchor_postings = _compute_postings(
        texts, partial(_build_anchor_postings, window=window, period=period)
    )
    is_shared = F.min("doc_id").over(by_hash) < F.max("doc_id").over(by_hash)
    candidate_spans = merge_spans(
        _spans_around_matches(anchor_postings, is_shared, before=period - 1, after=1)
    )

    window_postings = _compute_postings(
        join_on_row_key(texts, candidate_spans),
        partial(_build_window_postings, window=window),
    )
    is_duplicate = F.col("doc_id") > F.min("doc_id").over(by_hash)
    return merge_spans(
        _spans_around_matches(window_postings, is_duplicate, before=0, after=window)
    )


def _compute_postings(
    texts: DataFrame, kernel: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Apply `kernel` to batches of deduplicated rows, sorted by doc_id.

    A posting's shuffle key depends on its batch, so a retried task must produce the same batches.
    """

    def deduplicate_and_apply(docs: pa.RecordBatch) -> Columns:
        return kernel(
            docs.filter(group_start_mask(*map(np.asarray, docs["row_key"].flatten())))
        )

    sorted_texts = texts.sortWithinPartitions("row_key.doc_id", "row_key.content")
    return map_texts(sorted_texts, deduplicate_and_apply, _POSTINGS_SCHEMA)


def _spans_around_matches(
    postings: DataFrame, match_condition: Column, before: int, after: int
) -> DataFrame:
    """Return a span around each start offset of the postings matched within or across batches."""
    matched = postings.withColumn("matched", F.col("matched") | match_condition).filter(
        "matched"
    )
    key = F.struct("doc_id", "content").alias("row_key")
    positions = matched.select(key, F.explode("starts").alias("at"))
    return positions.withColumns(
        {"start": F.col("at") - before, "end": F.col("at") + after}
    )


def _build_anchor_postings(docs: pa.RecordBatch, window: int, period: int) -> Columns:
    encoded = EncodedWords(docs["text"])
    anchor_length = window - period + 1
    row_idx, starts = expand_group_indices(
        np.maximum(encoded.counts - anchor_length + 1, 0)
    )
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])[starts % period]
    row_idx = row_idx[in_cover]
    starts = starts[in_cover]
    hashes = encoded.run_hashes(row_idx, starts, anchor_length)
    postings = _group_postings(docs, row_idx, starts, hashes, np.zeros_like(hashes))
    # The first occurrence of a duplicated anchor is also shared, so mark it as matched too.
    postings["matched"] = np.isin(
        postings["group"], postings["group"][postings["matched"]]
    )
    return postings


def _build_window_postings(docs: pa.RecordBatch, window: int) -> Columns:
    """Build postings for the windows that start within each row's `spans` and fit in its text."""
    encoded = EncodedWords(docs["text"])
    spans = docs["spans"].flatten()
    parent_idx = pc.list_parent_indices(docs["spans"]).to_numpy()
    span_starts = np.maximum(spans.field("start").to_numpy(), 0)
    span_ends = np.minimum(
        spans.field("end").to_numpy(), encoded.counts[parent_idx] - window + 1
    )
    span_idx, offsets = expand_group_indices(np.maximum(span_ends - span_starts, 0))
    row_idx = parent_idx[span_idx]
    starts = span_starts[span_idx] + offsets
    return _group_postings(
        docs,
        row_idx,
        starts,
        *(encoded.run_hashes(row_idx, starts, window, seed) for seed in (0, 1)),
    )


def _group_postings(
    docs: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    check_hashes: np.ndarray,
) -> dict:
    """Build one posting per hash and row.

    Duplicates in later documents of the batch are marked `matched`, and their hash is salted to
    move them out of the original hash's group.
    """
    order = np.argsort(hashes, kind="stable")
    posting_offsets = np.flatnonzero(
        group_start_mask(hashes[order], check_hashes[order], row_idx[order])
    )
    row_idx, hashes, check_hashes = (
        column[order[posting_offsets]] for column in (row_idx, hashes, check_hashes)
    )
    doc_id, content = (field.to_numpy()[row_idx] for field in docs["row_key"].flatten())
    group_start_idx = np.maximum.accumulate(
        np.arange(len(posting_offsets)) * group_start_mask(hashes, check_hashes)
    )
    is_duplicate = doc_id > doc_id[group_start_idx]
    return {
        "hash": np.where(is_duplicate, hashes ^ splitmix64(doc_id), hashes).view(
            np.int64
        ),
        "check": check_hashes.view(np.int64),
        "doc_id": doc_id,
        "content": content,
        "starts": lists(
            starts[order].astype(np.int32), np.diff(posting_offsets, append=len(order))
        ),
        "matched": is_duplicate,
        "group": group_start_idx,
    }


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_tokens(tokens: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(spans.end, 0),
            F.array_append(spans.start, F.size(tokens)),
            lambda start, end: F.array_join(
                F.slice(tokens, start + 1, end - start), ""
            ),
        )
        return F.array_join(segments, "")

    return F.when(F.isnull(spans), text).otherwise(
        let(words(text, _WORD_AND_SPACE_PATTERN), join_remaining_tokens)
    )
