"""Removal of repeated byte strings by a sparse suffix array over the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import RollingHash, find_in_window, text_slices, window_minima
from quarry.sources.tables import fresh_dir, table_path

LENGTH = 100
#: Bytes whose least hash names the bucket of a string.
ANCHOR = 32
#: Suffixes that one task sorts together; buckets with more of them are split by string.
SUFFIXES_AT_ONCE = 200_000

STRETCH_SCHEMA = "bucket long, content long, doc_id long, start long, n long, repeated boolean, periodic boolean"


def _anchored(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of neighbouring strings that share their least anchor hash.

    Of equal stretches in a slice of text, only the first has to be compared with others.
    A stretch that has the hash in two places is periodic: it may repeat its own strings.
    """

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for text in text_slices(batch.column(1)):
                size = len(text.data)
                if size < length:
                    continue
                ends = np.repeat(text.offsets[1:], np.diff(text.offsets))
                whole = np.arange(size) + length <= ends
                rolling.load(text.data)
                hashes, width = rolling.windows(ANCHOR), length - ANCHOR + 1
                bucket, first, n = window_minima(hashes, width, whole)
                periodic = find_in_window(hashes, bucket, first, width) != find_in_window(
                    hashes, bucket, first + n + width - 2, width, -1
                )
                content = rolling.ranges(first, first + n - 1 + length)
                doc = np.searchsorted(text.offsets, first, "right") - 1
                start, doc_id = first - text.offsets[doc], ids[text.first + doc]
                order = np.lexsort((start, doc_id, content, bucket))
                bucket, content, doc_id, start, n, periodic = (
                    x[order] for x in (bucket, content, doc_id, start, n, periodic)
                )
                new = np.ones(len(order), bool)
                new[1:] = (bucket[1:] != bucket[:-1]) | (content[1:] != content[:-1])
                head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
                repeated = (doc_id != doc_id[head]) | (start != start[head])
                # What is settled here needs no bucket, so it is spread by its content and place.
                spread = np.where(repeated, content + start.astype(np.uint64) + doc_id.astype(np.uint64), bucket)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(spread.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(doc_id),
                        pa.array(start),
                        pa.array(n),
                        pa.array(repeated),
                        pa.array(periodic),
                    ],
                    names=["bucket", "content", "doc_id", "start", "n", "repeated", "periodic"],
                )

    return anchored


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by bucket, content and place: later copies, and those left to compare.

    The first of several different stretches in a bucket may share strings with others;
    the only one of its bucket shares none and is dropped, unless it is periodic. One row is carried from batch
    to batch, so a bucket can have any size.
    """
    names = ["bucket", "content", "doc_id", "start"]
    held, held_open = None, False
    for batch in batches:
        settled = batch.filter(batch.column(5))
        if settled.num_rows:
            yield settled
        rest = pa.Table.from_batches([batch.filter(pc.invert(batch.column(5)))])
        if held is not None:
            rest = pa.concat_tables([held, rest])
        if not rest.num_rows:
            continue
        bucket, content, doc_id, start = (rest[c].to_numpy() for c in names)
        new = np.ones(len(bucket), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (content[1:] != content[:-1])
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        copies = (doc_id != doc_id[head]) | (start != start[head])
        heads = np.flatnonzero(new)
        alike = bucket[heads[1:]] == bucket[heads[:-1]]
        open_heads = np.append(False, alike) | np.append(alike, False) | rest["periodic"].to_numpy()[heads]
        open_heads[0] |= held_open
        held, held_open = rest.slice(int(heads[-1]), 1), bool(open_heads[-1])
        open_rows = np.zeros(len(new), bool)
        open_rows[heads[:-1]] = open_heads[:-1]
        told = np.flatnonzero(copies | open_rows)
        out = rest.take(pa.array(told)).set_column(5, "repeated", pa.array(copies[told]))
        yield from out.combine_chunks().to_batches()
    if held is not None and held_open:
        yield from held.to_batches()


def previous_factors(suffixes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Longest match of each suffix with one at a smaller place, up to the suffixes' width.

    In suffix order, the longest such match is with the nearest suffix before or after
    that has a smaller place. Both are found by following pointers: whatever lies between
    a suffix and its pointer has a larger place, so the pointer's own pointer comes next.
    """
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    ordered, place = suffixes[order], places[order]
    n = len(order)
    differ = ordered[1:] != ordered[:-1]
    neighbours = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
    factors = np.zeros(n, np.int64)
    for step in (1, -1):
        pointer = np.arange(n + 2) - step
        pointer[[0, -1]] = [0, n + 1]
        padded = np.concatenate([[-1], place, [-1]])
        common = np.zeros(n + 2, np.int64)
        common[1 + (step > 0) : n + (step > 0)] = neighbours
        while True:
            wrong = np.flatnonzero((padded[pointer] >= padded) & (common > 0))
            if not len(wrong):
                break
            over = pointer[wrong]
            common[wrong], pointer[wrong] = np.minimum(common[wrong], common[over]), pointer[over]
        factors[order] = np.maximum(factors[order], common[1:-1])
    return factors


def _runs(doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of each run of neighbouring starts."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    head = np.ones(len(order), bool)
    head[1:] = (doc_id[1:] != doc_id[:-1]) | (np.diff(start) > 1)
    heads = np.flatnonzero(head)
    lasts = np.append(heads[1:], len(order))[: len(heads)] - 1
    return doc_id[heads], start[heads], start[lasts] - start[heads] + 1


def _cut_out(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes of each stretch to compare.

    A large bucket is cut into single strings, each a bucket of its own. Of equal ones
    in a slice of text only the first goes on; the others are settled and have no bytes.
    """

    def rows(text, bucket, doc_id, start, n, begin=None) -> pa.RecordBatch:
        strings = pa.nulls(len(start), pa.binary())
        if begin is not None:
            data = text.data.tobytes()
            strings = pa.array([data[a:b] for a, b in zip(begin.tolist(), (begin + n - 1 + length).tolist())], pa.binary())
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (bucket, doc_id, start, n)), strings], names=["bucket", "doc_id", "start", "n", "bytes"]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            marks = batch.column(2)
            bounds = np.concatenate([[0], np.cumsum([len(m) for m in marks])])
            columns = [x.to_numpy(zero_copy_only=False) for x in marks.flatten().flatten()]
            ids = batch.column(0).to_numpy()
            for text in text_slices(batch.column(1)):
                bucket, start, n, large = (x[bounds[text.first] : bounds[text.last]] for x in columns)
                doc = np.repeat(np.arange(text.last - text.first), np.diff(bounds[text.first : text.last + 1]))
                small = np.flatnonzero(~large & (text.offsets[doc] + start + n - 1 + length <= text.offsets[doc + 1]))
                yield rows(
                    text, bucket[small], ids[text.first + doc[small]], start[small], n[small], text.offsets[doc[small]] + start[small]
                )
                large = np.flatnonzero(large)
                if not len(large):
                    continue
                each = np.repeat(large, n[large])
                start = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(n[large]) - n[large], n[large])
                begin = text.offsets[doc[each]] + start
                fits = begin + length <= text.offsets[doc[each] + 1]
                doc_id, start, begin = ids[text.first + doc[each]][fits], start[fits], begin[fits]
                key = rolling.load(text.data).ranges(begin, begin + length).view(np.int64)
                order = np.lexsort((start, doc_id))
                _, first, place = np.unique(key[order], return_index=True, return_inverse=True)
                first = order[first]
                yield rows(text, key[first], doc_id[first], start[first], np.ones(len(first), np.int64), begin[first])
                head = np.empty(len(key), np.int64)
                head[order] = first[place]
                later = (doc_id != doc_id[head]) | (start != start[head])
                runs = _runs(doc_id[later], start[later])
                yield rows(text, runs[0] + runs[1], *runs)

    return cut


def _matched(length: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of strings that start earlier too, from stretches sorted by bucket."""

    def runs(rows: pa.Table) -> pa.RecordBatch:
        doc_id, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        strings = rows["bytes"].combine_chunks()
        offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(strings.buffers()[2], np.uint8)
        n = np.diff(offsets) - length + 1
        each = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[offsets[each] + step]
        doc_id, start = doc_id[each], start[each] + step
        by_place = np.lexsort((start, doc_id))
        new = np.zeros(len(each), np.int64)
        new[1:] = (np.diff(doc_id[by_place]) != 0) | (np.diff(start[by_place]) != 0)
        places = np.empty(len(each), np.int64)
        places[by_place] = np.cumsum(new)
        hits = previous_factors(suffixes, places) >= length
        return pa.RecordBatch.from_arrays([*map(pa.array, _runs(doc_id[hits], start[hits]))], names=["doc_id", "start", "n"])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, suffixes = [], 0
        for batch in batches:
            settled = pc.is_null(batch.column(4))
            yield batch.filter(settled).select(["doc_id", "start", "n"])
            batch = batch.filter(pc.invert(settled))
            if not batch.num_rows:
                continue
            waiting.append(batch)
            suffixes += pc.sum(batch.column(3)).as_py()
            if suffixes < most:
                continue
            rows = pa.Table.from_batches(waiting)
            bucket = rows["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))
            if whole:
                yield runs(rows.slice(0, whole).combine_chunks())
                rest = rows.slice(whole).combine_chunks()
                waiting, suffixes = rest.to_batches(), pc.sum(rest["n"]).as_py()
        if waiting:
            yield runs(pa.Table.from_batches(waiting).combine_chunks())

    return matched


def _without_spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2).to_pylist()
            for text in text_slices(batch.column(1)):
                change = np.zeros(len(text.data) + 1, np.int32)
                for k in range(text.first, text.last):
                    if spans[k]:
                        low, high = text.offsets[k - text.first : k - text.first + 2]
                        first = low + np.array([s["start"] for s in spans[k]])
                        np.add.at(change, np.minimum(first, high), 1)
                        np.add.at(change, np.minimum(first + [s["n"] - 1 + length for s in spans[k]], high), -1)
                gone = np.cumsum(change)[:-1] > 0
                begins = gone.copy()
                inner = text.offsets[:-1][text.offsets[:-1] < len(gone)]
                begins[1:] &= ~gone[:-1]
                begins[inner] = gone[inner]
                left = np.concatenate([[0], np.cumsum(~gone)])[text.offsets].astype(np.int32)
                n_spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[text.offsets])
                kept = pa.BinaryArray.from_buffers(
                    pa.binary(), len(left) - 1, [None, pa.py_buffer(left), pa.py_buffer(text.data[~gone].tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(text.first, len(n_spans)),
                        pa.array(np.diff(text.offsets)),
                        pa.array(n_spans),
                        kept,
                    ],
                    names=["doc_id", "n_bytes", "n_spans", "kept"],
                )

    return remaining


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, suffixes_at_once: int = SUFFIXES_AT_ONCE) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    Strings are judged on the given texts. Returns ``doc_id``, ``n_bytes``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes (which may end inside a
    character).

    The longest previous factor of a place in the corpus is its longest match with an
    earlier one; a string is removed if that is at least ``length``. Only suffixes of one
    bucket of the suffix array can match so far, and a string's bucket is named by the
    least hash among its 32-byte parts. Stretches of neighbouring strings with the same
    bucket travel as one row of hashes. Equal stretches are settled by these alone, first
    inside each slice of text; the few different ones that meet in a bucket are fetched
    and sorted as suffixes. A bucket too large for one task is split by whole strings.

    A null text is empty. Rows without a doc_id have no place in the order: they stay as
    they are and nothing is compared with them. Rows that repeat a doc_id are taken as
    one document.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    marks_at = fresh_dir(spark, "string-marks")
    (
        named.mapInArrow(_anchored(length), STRETCH_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "content", "doc_id", "start")
        .mapInArrow(_judged, STRETCH_SCHEMA)
        .drop("content", "periodic")
        .write.parquet(marks_at)
    )
    marks = spark.read.schema("bucket long, doc_id long, start long, n long, repeated boolean").parquet(marks_at)
    open_marks = marks.where("not repeated")
    large = (
        open_marks.groupBy("bucket")
        .agg(F.sum("n").alias("suffixes"))
        .where(F.col("suffixes") > suffixes_at_once)
        .select("bucket", F.lit(True).alias("large"))
    )
    wanted = (
        open_marks.join(large, "bucket", "left")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("bucket", "start", "n", F.coalesce("large", F.lit(False)).alias("large"))).alias("marks"))
    )
    matches = (
        named.join(wanted, "doc_id")
        .select("doc_id", "text", "marks")
        .mapInArrow(_cut_out(length), "bucket long, doc_id long, start long, n long, bytes binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_matched(length, suffixes_at_once), "doc_id long, start long, n long")
    )
    spans = (
        marks.where("repeated")
        .select("doc_id", "start", "n")
        .union(matches)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    )
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_without_spans(length), "doc_id long, n_bytes long, n_spans long, kept binary")
    )


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all ``documents`` without repeated strings of 100 bytes."""
    left = remove_repeated_strings(spark.read.parquet(table_path(tables_dir, "documents")))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
