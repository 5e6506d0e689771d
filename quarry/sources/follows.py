"""Follower adjacency lines ``user_id: id id ...`` parsed into records, with bad lines kept apart.

Blank lines (only whitespace) are skipped. The text before the first ':' must be
exactly one optionally signed ASCII integer; after it, commas count as
whitespace and every token must be such an integer. Anything else is a
quarantined line, so one malformed line never fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ASCII_INT_PATTERN, is_blank, tokens


def _id_list(tok: Column) -> Column:
    return F.transform(tok, lambda t: F.when(t.rlike(ASCII_INT_PATTERN), t.try_cast("bigint")))


def _parsed(line: Column) -> tuple[Column, Column, Column]:
    """User id, followed ids and whether the line is a valid record."""
    has_colon = F.instr(line, ":") > 0
    user_ids = _id_list(tokens(F.substring_index(line, ":", 1)))
    follows = _id_list(tokens(F.regexp_replace(F.substr(line, F.instr(line, ":") + 1), ",", " ")))
    user_id = F.when(has_colon & (F.size(user_ids) == 1), F.get(user_ids, 0))
    return user_id, F.when(has_colon, follows), user_id.isNotNull() & F.forall(follows, lambda x: x.isNotNull())


def _classified(lines: DataFrame) -> DataFrame:
    user_id, follows, valid = _parsed(F.col("line"))
    return lines.filter(~is_blank(F.col("line"))).withColumns({"_uid": user_id, "_ids": follows}).withColumn("_ok", valid)


def is_invalid_follow_line(line: Column) -> Column:
    """Whether a line is neither blank nor a valid record."""
    return ~is_blank(line) & ~F.coalesce(_parsed(line)[2], F.lit(False))


def classified_follow_lines(lines: DataFrame) -> DataFrame:
    """All lines but blank ones, parsed, with a ``valid`` flag; valid ones do not carry their text."""
    valid = F.coalesce("_ok", F.lit(False))
    return _classified(lines).select(
        "file_name",
        "line_no",
        F.col("_uid").alias("user_id"),
        F.when(valid, F.col("_ids")).alias("follows"),
        F.when(~valid, F.col("line")).alias("line"),
        valid.alias("valid"),
    )


def parse_follow_lines(lines: DataFrame) -> DataFrame:
    """Valid adjacency records: ``file_name, line_no, user_id, follows`` (ids in line order)."""
    return (
        _classified(lines)
        .filter(F.col("_ok"))
        .select("file_name", "line_no", F.col("_uid").alias("user_id"), F.col("_ids").alias("follows"))
    )


def follow_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot be parsed, unchanged, with file name and line number."""
    return (
        _classified(lines)
        .filter(~F.coalesce(F.col("_ok"), F.lit(False)))
        .select("file_name", "line_no", "line")
    )


def comma_separated_degrees(lines: DataFrame) -> DataFrame:
    """Out-degree per line in the comma-only reading: ``file_name, line_no, user_id, degree``.

    The list after the first ':' is split at commas only and its non-blank pieces
    are counted without being parsed, so ``1: 2 3`` has degree 1. Lines without a
    ':' or with an unparseable user id are left out (they are quarantined by
    :func:`follow_quarantine`).
    """
    line = F.col("line")
    after = F.substr(line, F.instr(line, ":") + 1)
    pieces = F.filter(F.split(after, ",", -1), lambda p: ~is_blank(p))
    user = tokens(F.substring_index(line, ":", 1))
    return (
        lines.filter(~is_blank(line) & (F.instr(line, ":") > 0))
        .withColumn("_u", user)
        .filter((F.size("_u") == 1) & F.get(F.col("_u"), 0).rlike(ASCII_INT_PATTERN))
        .select(
            "file_name",
            "line_no",
            F.get(F.col("_u"), 0).try_cast("bigint").alias("user_id"),
            F.size(pieces).cast("bigint").alias("degree"),
        )
        .filter(F.col("user_id").isNotNull())
    )
