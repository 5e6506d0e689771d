"""Physical-plan properties the jobs rely on for scale."""

import contextlib
import io

import pytest

from quarry.plans import climate, corpus, graph, hashing, rentals, sketches


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_top_k_per_group_is_limited_before_the_shuffle(spark, tables):
    plan = plan_of(corpus.top_words_by_dataset(spark, tables))
    physical = plan.split("== Physical Plan ==")[1]
    assert "WindowGroupLimit" in physical and "Partial" in physical


def test_filters_and_columns_reach_the_scan(spark, tables):
    plan = plan_of(corpus.word_count(spark, tables))
    assert "PushedFilters: [IsNotNull(path), StringEndsWith(path,.txt)]" in plan
    assert "ReadSchema: struct<path:string,line:string>" in plan
    rplan = plan_of(rentals.filter_month(spark, tables))
    assert "GreaterThanOrEqual(dteday" in rplan and "LessThan(dteday" in rplan


@pytest.mark.parametrize(
    "job",
    [corpus.word_count_report, rentals.rentals_report, climate.station_trend, graph.out_degree_summary,
     hashing.hash_keys, sketches.hll_registers, sketches.hll_accuracy_grid],
)
def test_no_row_at_a_time_python(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_climate_trend_is_one_aggregate_without_join(spark, tables):
    physical = plan_of(climate.period_difference(spark, tables)).split("== Physical Plan ==")[1]
    assert "Join" not in physical
