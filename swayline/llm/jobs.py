"""Jobs that run the operators on stored tables, with DuckDB reference queries where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import write_table_atomically, resolve_working_folder
from swayline.llm.capture_index import build_capture_index
from swayline.llm.decontamination import find_contamination
from swayline.llm.language_id import learn_languages
from swayline.llm.language_model import train_language_model
from swayline.llm.licenses import scan_licenses
from swayline.llm.minhash import SimilarityConfig
from swayline.llm.mixing import cyclic_weights, plan_mix
from swayline.llm.near_duplicates import group_near_duplicates
from swayline.llm.quality_classifier import TRAINING_WORDS, train_quality_classifier
from swayline.llm.quality_rules import QualityPolicy, evaluate_quality
from swayline.llm.repeated_passages import find_repeated_passages
from swayline.llm.tables import read_corpus_table
from swayline.llm.text import text_or_empty, words
from swayline.llm.warc import write_archives

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_BUDGET = 1.5

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    [(ord((doc_id::VARCHAR)[i // 8 + 1]) >> (i % 8))::BIGINT
        FOR i IN range(8 * strlen(doc_id::VARCHAR))],
    lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295))"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i : i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(w) - 2, least(len(w), 1)))]) AS shingles
    FROM worded),
posted AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM posted a JOIN posted b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles.

    Returns doc_id, n_shingles, component_id (the lowest doc_id in the group) and kept.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words, threshold))


REMAINING_WORDS_SQL = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format(_TEXT_SQL)} AS w FROM documents),
placed AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i, len(w) AS n FROM worded),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed),
judged AS (
    SELECT *, i + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Deduplicate long passages across documents, keeping the copy with the lowest doc_id.

    Returns doc_id, n_words, n_removed and kept_sha256 (hash of the space-joined remaining words).
    """
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words
    )
    digest = F.sha2(F.concat_ws(" ", words(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


LICENSE_PHRASES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
placed AS (
    SELECT doc_id, unnest(range(len(w))) AS start, unnest([CASE
        WHEN w[i : i + 1] = ['mit', 'license'] THEN 'mit'
        WHEN w[i : i + 1] = ['apache', 'license'] THEN 'apache'
        WHEN w[i : i + 2] = ['general', 'public', 'license'] THEN 'gpl'
        END FOR i IN generate_series(1, len(w))]) AS label
    FROM worded)
SELECT doc_id, any_value(len(w)) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM placed WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""


def license_scan(
    spark: SparkSession, data_dir: str, containment: float = 0.9
) -> DataFrame:
    """Label each document with the licenses detected by name or by notice text.

    Returns doc_id, n_words; n_base, first_word, last_word and base_labels (from name matches);
    labels (which also includes notice matches); and score (the highest notice containment).
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs, containment=containment).drop("matches")


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32_SQL} % 5 = 1 AS held_out,
        unnest(list_append({_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def language_model_scores(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Score every document with a bigram model trained on an 80% split of the corpus.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigram log10
    probability), score (bigram log10 probability) and the bigram model's perplexity.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = train_language_model(docs.filter(~held_out), seed=seed)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


PAYLOAD_REVISITS_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        nullif(min(page_id) OVER (PARTITION BY hex), page_id) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        (('0x' || substr(hex, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5) & 31) + 1]
        FOR i IN range(32)], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM hashed
"""


def web_archive_round_trip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages as WARC files to `archives`, then read them back to build the capture `index`.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (the page whose payload
    a revisit duplicates), url_key and capture_no (the capture's sequence number for that URL).
    """
    work_folder = resolve_working_folder(spark, work_dir, "web-archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archives(pages, work_folder / "archives", min_revisit_bytes=min_revisit_bytes)
    index = write_table_atomically(
        build_capture_index(spark, (work_folder / "archives").path),
        work_folder / "index",
    )
    payload_cols = "payload_bytes", "payload_digest"
    return index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url_key", "capture_no"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on a 75% split of the corpus.

    Returns doc_id, held_out, lang_pred (`und` if the text has no letters) and score (0 to 1).
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = learn_languages(docs.filter(~held_out)).identify(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    training_words: int = TRAINING_WORDS,
) -> DataFrame:
    """Score every document with a quality classifier trained on heuristics, without labeled data.

    Returns doc_id, score (the probability that the text is high quality) and kept.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_quality_classifier(docs, training_words).classify(docs, threshold)


TEXT_MEASURES_SQL = rf"""
WITH parted AS (
    SELECT doc_id, {_WORDS_SQL.format(_TEXT_SQL)} AS w,
        len(regexp_extract_all({_TEXT_SQL}, '[#*$%&|<>]')) AS n_symbols,
        [l FOR l IN string_split({_TEXT_SQL}, chr(10)) IF len({_WORDS_SQL.format("l")}) > 0] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS i,
        unnest([w[i : i + 2] FOR i IN range(1, len(w) - 1)]) AS three
    FROM parted),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY 1)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parted LEFT JOIN covered USING (doc_id)
"""


def quality_rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "source",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Apply quality rules with cutoffs that provably bound each stratum's false rejection rate.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (too
    short or repetitive), kept, failed_rules and guarantee (the scope in which the bound holds).
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    results = evaluate_quality(
        docs, labels, QualityPolicy(stratum, max_false_rejection)
    )
    return results.drop("cutoffs").withColumn(
        "failed_rules", F.array_join("failed_rules", ",")
    )


SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL.format(_TEXT_SQL)}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT 0::DOUBLE AS level
    UNION
    SELECT (1.5 * sum(source_size) - sum(if(is_full, 2 * source_size, 0)))::DOUBLE
        / sum(weight) FILTER (NOT is_full)
    FROM (SELECT *, level * weight >= 2 * source_size AS is_full FROM levels, sources)
    HAVING NOT bool_and(is_full))
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_epochs: int = 2,
) -> DataFrame:
    """Compute per-document sample counts that allocate a budget across sources by weight.

    Weights are assigned cyclically to sources sorted by name. Returns doc_id; size, source_size
    and target (in words); taken (words sampled into the mix); copies and source.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(weights), [budget], max_epochs).drop("budget")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two substitutions.

    Returns doc_id, contaminated, n_leaked_tokens and leaks (spans and item ids as JSON).
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.withColumn("leaks", F.to_json("leaks"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether doc_id hashes to `fold` out of `of` folds. False for a null doc_id."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
