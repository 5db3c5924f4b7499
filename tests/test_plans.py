"""Physical plans: no row-at-a-time Python, nothing unaggregated moved to one task, pushdown."""

from __future__ import annotations

import pytest

from tessera.plans import (
    document_jobs,
    edit_jobs,
    graph_jobs,
    kv_jobs,
    matrix_jobs,
    number_jobs,
    sensor_jobs,
    stats_jobs,
    text_jobs,
)

LAZY_QUERIES = [
    text_jobs.tokenize_delimited, text_jobs.tokenize_nonword, text_jobs.tokenize_nonword_keep_empty,
    text_jobs.filter_lines, text_jobs.line_count_job, text_jobs.count_matching_lines_by_work,
    text_jobs.word_count_by_work, text_jobs.vocabulary_size, text_jobs.frequent_terms, text_jobs.top_words_per_work,
    text_jobs.union_word_counts, text_jobs.nonword_count_no_empty_job, text_jobs.speaker_turns_by_work,
    text_jobs.speaker_stats, text_jobs.sampled_word_count,
    number_jobs.parse_number_tokens, number_jobs.number_total, number_jobs.sum_above_job,
    stats_jobs.column_means, stats_jobs.moment_sums_by_series, stats_jobs.pearson_by_series,
    stats_jobs.hit_ratio_pi_estimate, stats_jobs.sampled_counter_job, stats_jobs.sampled_count_by_user,
    sensor_jobs.valid_readings, sensor_jobs.station_month_values,
    matrix_jobs.parse_matrix_vector, matrix_jobs.cell_products,
    graph_jobs.parse_adjacency, graph_jobs.transition_matrix,
    kv_jobs.kv_lookup, document_jobs.find_documents, document_jobs.professors_from_documents,
    edit_jobs.late_edit_report,
]
PYTHON_ALLOWED = {"find_documents", "professors_from_documents"}
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _operator_lines(plan: str) -> list[str]:
    return [line.lstrip(" :+-*()0123456789").strip() for line in plan.splitlines() if line.strip()]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_plan_shape(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "BatchEvalPython" not in plan
    if query.__name__ not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan
    lines = _operator_lines(plan)
    for i, line in enumerate(lines):
        if line.startswith("Exchange SinglePartition"):
            below = lines[i + 1]
            assert below.startswith(AGGREGATES), f"{query.__name__}: unaggregated rows moved to one task: {below}"


def test_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(text_jobs.filter_lines(spark, sf_small))
    assert "StringContains(line,Liebe)" in plan
    plan = _plan(text_jobs.word_count_by_work(spark, sf_small))
    assert "ReadSchema: struct<work_id:bigint,line:string>" in plan
    plan = _plan(stats_jobs.pearson_by_series(spark, sf_small))
    assert "ReadSchema: struct<series:string,x:double,y:double>" in plan


def test_counts_combine_before_the_shuffle(spark, sf_small):
    plan = _plan(text_jobs.word_count_by_work(spark, sf_small))
    assert "partial_count" in plan
    plan = _plan(text_jobs.top_words_per_work(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_secondary_sort_numbering_reuses_the_layout(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators import ordering

    readings = sensor_jobs.valid_readings(spark, sf_small)
    laid_out = ordering.secondary_sort(readings, ["year_month"], ["value", "line_id"], 4)
    numbered = laid_out.withColumn("seq", F.row_number().over(Window.partitionBy("year_month").orderBy("value", "line_id")))
    plan = _plan(numbered)
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
