from quarry.operators import graph as G
from quarry.sources.follows import comma_separated_degrees, follow_quarantine, parse_follow_lines


def lines(spark, texts):
    return spark.createDataFrame(
        [("f.txt", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def test_out_and_in_degree_summaries(spark):
    recs = parse_follow_lines(lines(spark, ["10: 2 3", "2: 3,3", "   ", "4:"]))
    out = G.degree_summary(G.out_degree(recs), "n_records").first()
    assert (out["n_records"], out["top_user"], out["top_degree"], out["n_zero"]) == (3, 2, 2, 1)
    assert abs(out["mean_degree"] - 4 / 3) < 1e-12
    ind = G.degree_summary(G.in_degree(recs), "n_users").first()
    assert (ind["n_users"], ind["top_user"], ind["top_degree"], ind["mean_degree"], ind["n_zero"]) == (4, 3, 3, 1.0, 2)


def test_separators_and_malformed_lines(spark):
    texts = ["1: 2, 3\t4 ,5\r", " 7 :8", "# comment", "9 2", "x: 1", "5: 1 y", "6: 1.5", "", "12 13: 1", "+3: -4"]
    df = lines(spark, texts)
    recs = {r["line_no"]: (r["user_id"], list(r["follows"])) for r in parse_follow_lines(df).collect()}
    assert recs == {1: (1, [2, 3, 4, 5]), 2: (7, [8]), 10: (3, [-4])}
    assert sorted(r["line_no"] for r in follow_quarantine(df).collect()) == [3, 4, 5, 6, 7, 9]


def test_edges_keep_repeats_and_self_loops(spark):
    recs = parse_follow_lines(lines(spark, ["1: 1 2 2"]))
    edges = [(r["pos"], r["src"], r["dst"]) for r in G.adjacency_edges(recs).orderBy("pos").collect()]
    assert edges == [(1, 1, 1), (2, 1, 2), (3, 1, 2)]


def test_empty_graph_summary(spark):
    recs = parse_follow_lines(lines(spark, ["  "]))
    row = G.degree_summary(G.out_degree(recs), "n_records").first()
    assert (row["n_records"], row["top_user"], row["top_degree"], row["mean_degree"], row["n_zero"]) == (0, None, None, 0.0, 0)


def test_ties_go_to_smaller_id_even_for_negative_ids(spark):
    degrees = spark.createDataFrame([(5, 2), (-7, 2), (3, 1)], "user_id bigint, degree bigint")
    assert G.max_degree_user(degrees, "out").first()["user_id"] == -7


def test_comma_only_reading(spark):
    df = lines(spark, ["1: 2 3", "2: 3,3", "4:", "5: 6, ,7", "x: 1", "   "])
    got = {r["user_id"]: r["degree"] for r in comma_separated_degrees(df).collect()}
    assert got == {1: 1, 2: 2, 4: 0, 5: 2}


def test_comma_only_summary_on_table(spark, data_dir):
    from quarry.plans import graph

    plain = graph.out_degree_summary(spark, f"{data_dir}/sf0.001").first()
    comma = graph.out_degree_summary(spark, f"{data_dir}/sf0.001", comma_only=True).first()
    assert comma["n_records"] >= plain["n_records"] and comma["mean_degree"] <= plain["mean_degree"] + 1e-12
