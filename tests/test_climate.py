from quarry.functions.parsing import julian_day, parse_date, parse_double
from quarry.operators import climate as C

RAW = "station string, station_name string, obs_date string, tmax string, tmin string"


def test_dates_and_julian_days(spark):
    df = spark.createDataFrame([(s,) for s in ["2000-01-01", "20000101", "20120230", "junk", "0000-01-01", None]], "s string")
    rows = df.select(parse_date("s").alias("d"), julian_day(parse_date("s")).alias("j")).collect()
    assert [r["j"] for r in rows] == [2451545, 2451545, None, None, None, None]


def test_temperature_text(spark):
    df = spark.createDataFrame([(s,) for s in ["57", "57.3", "-4", "M", "", None, "NaN", "1e3"]], "s string")
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got[:3] == [57.0, 57.3, -4.0] and got[3:6] == [None, None, None] and got[6] != got[6] and got[7] is None


def test_slopes_need_two_distinct_days(spark):
    rows = [("A", "a", "2000-01-01", "10", "10"), ("A", "a", "2000-01-02", "12", "12"), ("A", "a", "20000103", "14", "14"),
            ("B", "b", "2000-01-01", "1", "1"),
            ("C", "c", "2000-01-01", "1", "1"), ("C", "c", "2000-01-01", "3", "3"),
            ("A", "a", "2000-01-04", "NaN", "1"), (None, "a", "2000-01-05", "1", "1")]
    slopes = C.station_trend(C.clean_observations(spark.createDataFrame(rows, RAW))).collect()
    assert [(r["station"], round(r["beta"], 12)) for r in slopes] == [("A", 2.0)]


def test_period_difference_in_celsius(spark):
    rows = [("A", "a", "1910-05-01", "50", "50"), ("A", "a", "1919-05-01", "52", "52"), ("A", "a", "1920-05-01", "99", "99"),
            ("A", "a", "2015-05-01", "60", "60"), ("B", "b", "2015-05-01", "60", "60")]
    diffs = C.period_difference(C.label_periods(C.clean_observations(spark.createDataFrame(rows, RAW)))).collect()
    assert [(r["station"], r["tavg_1910s"], r["tavg_2010s"], round(r["tavgdiff"], 12)) for r in diffs] == [("A", 51.0, 60.0, 5.0)]


def test_reject_reasons_in_order(spark):
    rows = [(None, None, "x", "1", "1"), ("A", None, "2000-01-01", "1", "1"), ("A", "a", "2000-02-30", "M", "1"),
            ("A", "a", "2000-01-01", "M", "1"), ("A", "a", "2000-01-01", "1", "1")]
    got = {r["reason"]: r["n_rows"] for r in C.reject_counts(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {"station": 1, "name": 1, "date": 1, "temperature": 1}


def test_quartiles_are_observed_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [4, 2, 1, 3]], "v double")
    row = C.value_summary(df, "v").first()
    assert (row["n"], row["vmin"], row["q1"], row["q2"], row["q3"], row["vmax"], row["frac_pos"]) == (4, 1.0, 1.0, 2.0, 3.0, 4.0, 1.0)


def test_quartiles_match_rank_rule_on_larger_input(spark):
    values = [((i * 7919) % 1009) / 7.0 - 50 for i in range(1009)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = C.value_summary(df, "v").first()
    ordered = sorted(values)
    n = len(values)
    for p, got in ((0.25, row["q1"]), (0.5, row["q2"]), (0.75, row["q3"])):
        target = max(1, -(-int(p * n * 1000) // 1000))
        rank = ordered.index(got) + 1
        assert abs(rank - target) <= 0.001 * n + 1


def test_empty_summary_is_zeros(spark):
    df = spark.createDataFrame([], "v double")
    row = C.value_summary(df, "v").first()
    assert tuple(row) == (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_exact_quartiles_follow_rank_rule(spark):
    values = [float((i * 37) % 101) for i in range(101)] + [5.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = C.value_summary(df, "v", exact=True).first()
    ordered = sorted(values)
    n = len(values)
    import math

    for p, got in ((0.25, row["q1"]), (0.5, row["q2"]), (0.75, row["q3"])):
        assert got == ordered[max(1, math.ceil(p * n)) - 1]
    approx = C.value_summary(df, "v").first()
    assert (approx["q1"], approx["q2"], approx["q3"]) == (row["q1"], row["q2"], row["q3"])
