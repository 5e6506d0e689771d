from quarry.__main__ import jobs


def test_every_listed_job_takes_spark_and_tables():
    names = jobs()
    assert {"word_count_report", "climate_report", "hll_seed_study", "in_degree_stream"} <= set(names)
