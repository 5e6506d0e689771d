"""Jobs on small raw files, run from the shell with their options."""

import pytest

from quarry.__main__ import main
from quarry.sources.corpus import CORPUS_SUFFIX


@pytest.fixture()
def run(spark, workdir):
    """Runs a job on one made-up file and returns its figures and the folder of its invalid lines."""

    def run(job, text, *options, name="data" + CORPUS_SUFFIX):
        with open(f"{workdir}/{name}", "w", newline="") as f:
            f.write(text)
        assert main([job, f"{workdir}/{name}", f"{workdir}/out", *options]) == 0
        return {r["measure"]: r["value"] for r in spark.read.parquet(f"{workdir}/out").collect()}

    return run


def test_planets(spark, run, workdir):
    header = "Constellation,Star,Planet,Distance_ly,Mass_earth,MineralValue,Discovered\n"
    text = f'{header}Lyra,Prime,a,1,1,5,x\r\n"Ly,ra",Alpha,b,1,1,7,x\nbad,line\n{header}Lyra,Prime,c,1,1,9,x\nLyra,Beta,d,1,1,n/a,x\n'
    got = run("minerals_files", text, "--k", "2", "--invalid-dir", f"{workdir}/invalid", name="planets.csv")
    assert got == {"total_1": 14, "total_2": 7}
    invalid = spark.read.parquet(f"{workdir}/invalid").collect()
    assert {tuple(r) for r in invalid} == {("planets.csv", 4, "bad,line"), ("planets.csv", 7, "Lyra,Beta,d,1,1,n/a,x")}


def test_followers(spark, run, workdir):
    text = "1: 2 3,3\n\n2:\nx: 1\n3: 1 y\n4: 3"
    options = ["--invalid-dir", f"{workdir}/invalid"]
    assert run("followers_files", text, *options) == {"top_degree": 3, "mean_degree": 1, "n_zero": 2}
    assert {(r["line_no"], r["line"]) for r in spark.read.parquet(f"{workdir}/invalid").collect()} == {(4, "x: 1"), (5, "3: 1 y")}


def test_follows(run):
    assert run("follows_files", "1: 2 3,3\n2:\n\n") == {"top_degree": 3, "mean_degree": 1.5, "n_zero": 1}


def test_words(run):
    text = " ".join(f"word{k % 500}" for k in range(2000))
    assert run("words_files", text, "--seed", "0x9747b28c", "--m", "4096")["estimate"] == pytest.approx(500, rel=0.05)


def test_rentals(run):
    text = "instant,dteday,hr,cnt,system_id\n1,2012-01-05,0,10,1\n2,2012-01-05,1,,1\n3,2012-02-01,0,30,x\n"
    assert run("rentals_files", text, "--month", "2012-02", name="r.csv") == {"n_rows": 3, "avg_hourly": 20, "avg_daily_month": 30}


def test_weather(run):
    rows = "".join(f"S,N,{y}-01-0{d},,{t},{t}\n" for y, t in ((1910, 50), (2010, 59)) for d in (1, 2))
    got = run("climate_files", "station,station_name,obs_date,prcp,tmax,tmin\n" + rows + "S,,1910-01-01,,50,50\n", name="w.csv")
    assert got == {"n_clean": 4, "s_count": 1, "s_pos": 1, "d_count": 1, "d_pos": 1}


def test_options_of_other_jobs_are_refused(workdir):
    with pytest.raises(SystemExit):
        main(["words_files", workdir, f"{workdir}/out", "--k", "3"])
