"""Test the LLM jobs on stored tables against DuckDB reference SQL and held-out data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from swayline import cli
from swayline.llm import jobs
from tests.comparison import assert_same_rows, run_sql

SQL_BY_JOB = {
    jobs.near_duplicate_groups: jobs.SHINGLE_COMPONENTS_SQL,
    jobs.repeated_passage_removal: jobs.REMAINING_WORDS_SQL,
    jobs.license_scan: jobs.LICENSE_PHRASES_SQL,
    jobs.language_model_scores: jobs.UNIGRAM_SCORES_SQL,
    jobs.web_archive_round_trip: jobs.PAYLOAD_REVISITS_SQL,
    jobs.quality_rule_verdicts: jobs.TEXT_MEASURES_SQL,
    jobs.source_mix: jobs.SOURCE_TARGETS_SQL,
}


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_columns_match_reference_sql(spark, small_data, job):
    expected = run_sql(SQL_BY_JOB[job], small_data)
    assert_same_rows(
        job(spark, small_data).select(expected.column_names).toArrow(), expected
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    test_df = (
        jobs.language_predictions(spark, medium_data)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert share(test_df, "lang_pred = lang") >= 0.98


def test_quality_classifier_agrees_with_unseen_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    scored_df = jobs.quality_scores(spark, medium_data).join(labels_df, "doc_id")
    assert share(scored_df, "kept = (quality = 1)") >= 0.97


def test_calibrated_rules_reject_low_quality_and_keep_high_quality(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    verdicts_df = jobs.quality_rule_verdicts(spark, medium_data).join(
        labels_df, "doc_id"
    )
    assert share(verdicts_df.where("quality = 1 AND NOT base_failed"), "kept") >= 0.98
    assert share(verdicts_df.where("quality = 0"), "kept") <= 0.05


def test_flags_documents_containing_benchmark_items(spark, medium_data):
    query = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_match_ids = set(run_sql(query, medium_data)["doc_id"].to_pylist())
    flagged = (
        jobs.benchmark_contamination(spark, medium_data).where("contaminated").collect()
    )
    assert exact_match_ids <= {row.doc_id for row in flagged}
    assert 0 < len(flagged) <= 1.2 * len(exact_match_ids)


@pytest.mark.parametrize(
    "job",
    [
        jobs.license_scan,
        jobs.quality_rule_verdicts,
        jobs.source_mix,
        jobs.benchmark_contamination,
    ],
)
def test_plans_use_only_jvm_operators_and_equi_joins(
    spark, monkeypatch, capsys, small_data, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, small_data).explain()
    plans = capsys.readouterr().out
    assert "documents.parquet" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("job", [jobs.language_predictions, jobs.quality_scores])
def test_models_handle_invalid_utf8(spark, tmp_path, job):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(x'6120fffe20c3') AS text, 'en' AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert [row.doc_id for row in job(spark, str(tmp_path)).collect()] == [1]


@pytest.mark.parametrize("name", cli.get_module_jobs(jobs))
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"], cli.get_module_jobs(jobs))
    assert exc_info.value.code == 0 and "--data-dir" in capsys.readouterr().out
