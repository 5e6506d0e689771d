"""Arguments and locations are checked before any work runs."""

import pytest
from pyspark.errors import AnalysisException

from quarry.plans import corpus, rentals, sketches


def test_register_count_must_be_a_power_of_two(spark, data_dir):
    for m in (0, 1000, 3, (1 << 32) * 2):
        with pytest.raises(ValueError):
            sketches.approx_distinct_words(spark, f"{data_dir}/sf0.001", 0, m)


def test_missing_corpus_location_fails_early(spark, workdir):
    with pytest.raises(AnalysisException):
        corpus.word_count_report(spark, f"{workdir}/no-such-folder")
    with pytest.raises(AnalysisException):
        sketches.approx_distinct_words(spark, f"{workdir}/no-such-folder")
    with pytest.raises(AnalysisException):
        corpus.text_tree_report(spark, f"{workdir}/no-such-tree")


def test_bad_month_is_rejected(spark, data_dir):
    with pytest.raises(ValueError):
        rentals.mean_daily_total(spark, f"{data_dir}/sf0.001", "2012-13")
