from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    Doc,
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_docs,
    prose,
    split_words,
)

BENCHMARK_ITEM = prose("benchmark", 20)


def write_tables(spark, data_dir, docs):
    tables = {
        "documents": documents(spark, docs),
        "labels": spark.range(100, 500).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_pipeline_removes_bad_content_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: prose(n, 120) for n in range(100, 500)}
    unique_text = prose("own", 150)
    dirty = {
        1: clean[100].upper(),
        501: clean[101],
        502: replace_words(clean[102], [60]),
        503: f"{unique_text} {' '.join(split_words(clean[103])[10:70])}",
        504: f"{prose('leaky', 80)} {replace_words(BENCHMARK_ITEM, [9])}",
    }
    docs = [Doc(*row) for row in (clean | dirty).items()] + make_edge_case_docs()
    input_df = write_tables(spark, tmp_path, docs)
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_columns_preserved(mixed_df, input_df)

    first_epoch = mixed_df.filter("epoch = 1").select("doc_id", "text").collect()
    assert Counter(doc_id for doc_id, _ in first_epoch) == Counter(
        [*clean, 503, 2**63 - 1, -9, -9, None]
    )
    texts = dict(first_epoch)
    assert texts[503] == f"{unique_text} " and all(
        texts[doc_id] == text for doc_id, text in clean.items()
    )
    assert {row.epoch for row in mixed_df.select("epoch").collect()} == {1, 2}


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    input_df = write_tables(spark, tmp_path, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.collect() == [] and mixed_df.columns == [*input_df.columns, "epoch"]
