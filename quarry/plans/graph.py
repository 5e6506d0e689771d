"""Follower-graph jobs: parsing, out- and in-degrees, their summaries and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.text import TOKEN_PATTERN, WHITESPACE_CLASS
from quarry.operators import graph as G
from quarry.operators import influence
from quarry.sources.follows import classified_follow_lines, comma_separated_degrees, follow_quarantine, parse_follow_lines
from quarry.sources.tables import read_table, split_valid


# DuckDB statements that state the same results over the raw tables, used to check the jobs.
_INT = "'[+-]?[0-9]+'"
FOLLOW_PARSED_SQL = (
    "SELECT file_name, line_no, line, "
    f"regexp_extract_all(substring(line, 1, strpos(line, ':') - 1), '{TOKEN_PATTERN}') AS utoks, "
    f"list_transform(regexp_extract_all(replace(substring(line, strpos(line, ':') + 1), ',', ' '), '{TOKEN_PATTERN}'), "
    f"lambda t: CASE WHEN regexp_full_match(t, {_INT}) THEN TRY_CAST(t AS BIGINT) END) AS ids "
    f"FROM follow_lines WHERE NOT regexp_full_match(line, '{WHITESPACE_CLASS}*')"
)
FOLLOW_CLASSIFIED_SQL = (
    "SELECT *, CASE WHEN strpos(line, ':') > 0 AND len(utoks) = 1 AND regexp_full_match(utoks[1], "
    f"{_INT}) THEN TRY_CAST(utoks[1] AS BIGINT) END AS user_id FROM ({FOLLOW_PARSED_SQL})"
)
RECORDS_SQL = (
    "SELECT file_name, line_no, user_id, ids AS follows FROM ("
    f"{FOLLOW_CLASSIFIED_SQL}) WHERE user_id IS NOT NULL AND NOT list_contains(list_transform(ids, lambda x: x IS NULL), true)"
)
SCAN_ADJACENCY_LIST_SQL = RECORDS_SQL
FOLLOW_LINE_QUARANTINE_SQL = (
    f"SELECT file_name, line_no, line FROM ({FOLLOW_CLASSIFIED_SQL}) "
    "WHERE user_id IS NULL OR list_contains(list_transform(ids, lambda x: x IS NULL), true)"
)
ADJACENCY_EDGES_SQL = (
    "SELECT file_name, line_no, CAST(generate_subscripts(follows, 1) AS INT) AS pos, user_id AS src, "
    f"unnest(follows) AS dst FROM ({RECORDS_SQL})"
)
OUT_DEGREE_SQL = f"SELECT file_name, line_no, user_id, len(follows)::BIGINT AS degree FROM ({RECORDS_SQL})"
IN_DEGREE_SQL = (
    "SELECT id AS user_id, sum(w)::BIGINT AS degree FROM ("
    f"SELECT user_id AS id, 0 AS w FROM ({RECORDS_SQL}) UNION ALL "
    f"SELECT unnest(follows) AS id, 1 AS w FROM ({RECORDS_SQL})) GROUP BY id"
)


def _summary_sql(degrees: str, count_name: str) -> str:
    return (
        f"SELECT count(*)::BIGINT AS {count_name}, arg_max(user_id, (degree, -user_id)) AS top_user, "
        "max(degree) AS top_degree, coalesce(avg(degree), 0.0) AS mean_degree, "
        f"count(*) FILTER (WHERE degree = 0)::BIGINT AS n_zero FROM ({degrees})"
    )


OUT_DEGREE_SUMMARY_SQL = _summary_sql(OUT_DEGREE_SQL, "n_records")
IN_DEGREE_SUMMARY_SQL = _summary_sql(IN_DEGREE_SQL, "n_users")
MAX_DEGREE_USER_SQL = (
    f"SELECT 'out' AS direction, arg_max(user_id, (degree, -user_id)) AS user_id, max(degree) AS degree FROM ({OUT_DEGREE_SQL}) "
    f"UNION ALL SELECT 'in', arg_max(user_id, (degree, -user_id)), max(degree) FROM ({IN_DEGREE_SQL})"
)
def _quantiles_sql(degrees: str, direction: str) -> str:
    ranked = f"SELECT degree, row_number() OVER (ORDER BY degree) AS rn, count(*) OVER () AS n FROM ({degrees})"
    q = "max(degree) FILTER (WHERE rn = greatest(1, ceil({p} * n)))"
    return (
        f"SELECT '{direction}' AS direction, count(*)::BIGINT AS n, {q.format(p=0.25)} AS q1, {q.format(p=0.5)} AS q2, "
        f"{q.format(p=0.75)} AS q3, {q.format(p=0.99)} AS p99, max(degree) AS max FROM ({ranked})"
    )


DEGREE_PERCENTILES_SQL = f"{_quantiles_sql(OUT_DEGREE_SQL, 'out')} UNION ALL {_quantiles_sql(IN_DEGREE_SQL, 'in')}"
OUT_DEGREE_DISTRIBUTION_SQL = f"SELECT degree, count(*)::BIGINT AS n_records FROM ({OUT_DEGREE_SQL}) GROUP BY degree"
IN_DEGREE_DISTRIBUTION_SQL = f"SELECT degree, count(*)::BIGINT AS n_users FROM ({IN_DEGREE_SQL}) GROUP BY degree"

FOLLOW_SUGGESTIONS_SQL = f"""
WITH follows AS (SELECT DISTINCT src, dst FROM ({ADJACENCY_EDGES_SQL}) WHERE src != dst),
paths AS (
  SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS n_via
  FROM follows a JOIN follows b ON a.dst = b.src WHERE a.src != b.dst GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_via DESC, suggested_id) AS rank, suggested_id, n_via
FROM paths ANTI JOIN follows ON src = user_id AND dst = suggested_id QUALIFY rank <= 10
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_follow_lines(read_table(spark, tables_dir, "follow_lines"))


def _loaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency records; invalid lines are written to the job's folder."""
    records, _ = split_valid(classified_follow_lines(read_table(spark, tables_dir, "follow_lines")), "follow-lines")
    return records.drop("line")


def scan_adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency records: ``file_name, line_no, user_id, follows``."""
    return _loaded_records(spark, tables_dir)


def follow_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower lines that cannot be parsed."""
    return follow_quarantine(read_table(spark, tables_dir, "follow_lines"))


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per follow edge."""
    return G.adjacency_edges(_records(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followed ids per adjacency record."""
    return G.out_degree(_records(spark, tables_dir))


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers per user, users with none included."""
    return G.in_degree(_records(spark, tables_dir))


def out_degree_summary(spark: SparkSession, tables_dir: str, comma_only: bool = False) -> DataFrame:
    """Who follows the most, mean out-degree and records with none.

    With ``comma_only`` the lists are read with commas as the only separator and
    their pieces are counted unparsed (``1: 2 3`` has degree 1).
    """
    if comma_only:
        degrees = comma_separated_degrees(read_table(spark, tables_dir, "follow_lines"))
    else:
        degrees = G.out_degree(_loaded_records(spark, tables_dir))
    return G.degree_summary(degrees, "n_records")


def in_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most followed user, mean in-degree and users with no followers."""
    return G.degree_summary(G.in_degree(_loaded_records(spark, tables_dir)), "n_users")


def max_degree_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top out-degree and top in-degree user, ties to the smaller id."""
    records = _records(spark, tables_dir)
    return G.max_degree_user(G.out_degree(records), "out").unionByName(
        G.max_degree_user(G.in_degree(records), "in")
    )


def degree_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, 99th percentile and maximum of out-degree per record and in-degree per user."""
    records = _records(spark, tables_dir)
    return G.degree_quantiles(G.out_degree(records), "out").unionByName(
        G.degree_quantiles(G.in_degree(records), "in")
    )


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per out-degree value."""
    return G.degree_distribution(G.out_degree(_records(spark, tables_dir)), "n_records")


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per in-degree value."""
    return G.degree_distribution(G.in_degree(_records(spark, tables_dir)), "n_users")


def follower_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of each user: a follow counts more when it comes from an influential user."""
    return influence.pagerank(_records(spark, tables_dir))


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each user, the ``k`` ids that most of the users they follow also follow."""
    return influence.follow_suggestions(_records(spark, tables_dir), k)
