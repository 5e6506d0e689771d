"""Ranked lexical search: the best documents for each query text, by the Best Position Algorithm."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text_arrays import RollingHash, TextSlice, find_words, lower_ascii, text_slices
from quarry.sources.tables import checkpointed, table_path

RESULTS = 50
#: Query terms, repeats in other queries counted, that are searched in one pass over the documents.
QUERY_TERMS = 1_000_000
#: Postings that a task ranks at once.
BLOCK_POSTINGS = 2_000_000
#: Groups into which the finds of a query are first dealt, so that no task ranks them all.
FIND_GROUPS = 64

#: Bytes of terms: ASCII digits and letters, and all bytes of other characters.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def term_hashes(text: TextSlice, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a slice, A-Z in lower case, and the document bounds in them."""
    terms = find_words(text, TERM_BYTES[text.data])
    return rolling.load(lower_ascii(text.data)).ranges(terms.starts, terms.ends).view(np.int64), terms.bounds


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rolling = RollingHash()
    for batch in batches:
        for text in text_slices(batch.column(1)):
            hashes, bounds = term_hashes(text, rolling)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(text.first, text.last - text.first),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), hashes),
                ],
                names=["item_id", "terms"],
            )


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """Queries with their distinct terms, ``QUERY_TERMS`` of them at a time, or one query if it has more."""
    terms = queries.select("item_id", "text").mapInArrow(_query_terms, "item_id long, terms array<long>")
    rows = terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    block, size = [], 0
    for row in rows.toLocalIterator():
        if block and size + len(row.terms) > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield block


def _postings(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            for text in text_slices(batch.column(1)):
                hashes, bounds = term_hashes(text, rolling)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(bounds)) * len(vocabulary)).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(text.first, text.last - text.first),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(ends, (pairs % len(vocabulary)).astype(np.int32)),
                        pa.ListArray.from_arrays(ends, times.astype(np.int32)),
                    ],
                    names=["doc_id", "n_terms", "terms", "times"],
                )
                yield rows.filter(pa.array(np.diff(bounds) > 0))

    return postings


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + lengths[i]`` of all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class ImpactLists:
    """Documents of a block, by term in falling order of impact, and by document."""

    def __init__(self, terms: np.ndarray, impacts: np.ndarray, bounds: np.ndarray, n_terms: int) -> None:
        self.terms, self.impacts, self.bounds = terms, impacts, bounds
        self.owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.order = np.lexsort((-impacts, terms))
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(terms))
        self.list_bounds = np.searchsorted(terms[self.order], np.arange(n_terms + 1))
        self.wanted = np.zeros(n_terms, bool)
        self.seen = np.zeros(len(terms), bool)
        self.scored = np.zeros(len(bounds), bool)

    def first_unseen(self, start: int, end: int) -> int:
        """The first place from ``start`` on that is not seen, or ``end``."""
        place = start + int(self.seen[start:end].argmin())
        return end if self.seen[place] else place

    def search(self, query: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the block and their scores, with all that are among its ``k`` best and reach ``least``.

        The lists of the query's terms are read from the top, some places in each round. A
        document met for the first time is looked up in all lists at once, and its places
        there count as seen. The best position of a list is the end of its seen places
        without a gap. No document still unseen can score more than the impacts that follow
        the best positions add up to, so the search ends when this sum is below the k-th
        score; at an equal sum it goes on, as ties are broken by id.
        """
        self.wanted[query] = True
        best, ends = self.list_bounds[query], self.list_bounds[query + 1]
        best, ends = best[best < ends], ends[best < ends]
        found, scores, touched, step = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [], 4
        while len(best) and self.impacts[self.order[best]].sum() >= least:
            near = self.order[_ragged(best, np.minimum(step, ends - best))]
            new = np.unique(self.owner[near])
            new = new[~self.scored[new]]
            self.scored[new] = True
            lengths = self.bounds[new + 1] - self.bounds[new]
            looked_up = _ragged(self.bounds[new], lengths)
            hits = self.wanted[self.terms[looked_up]]
            totals = np.zeros(len(new), np.int64)
            np.add.at(totals, np.repeat(np.arange(len(new)), lengths)[hits], self.impacts[looked_up[hits]])
            touched.append(self.place[looked_up[hits]])
            self.seen[touched[-1]] = True
            found.append(new)
            scores.append(totals)
            best = np.array([self.first_unseen(a, b) for a, b in zip(best.tolist(), ends.tolist())])
            best, ends = best[best < ends], ends[best < ends]
            if sum(map(len, scores)) >= k:
                scores = [np.concatenate(scores)]
                least = max(least, int(np.partition(scores[0], -k)[-k]))
            step *= 2
        documents, totals = np.concatenate(found), np.concatenate(scores)
        self.wanted[query] = self.scored[documents] = False
        for places in touched:
            self.seen[places] = False
        return documents[totals >= least], totals[totals >= least]


def _searcher(
    queries: list[tuple[int | None, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in queries]

        def rank(block: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(block).combine_chunks()
            column = {name: rows.column(name).chunk(0) for name in rows.column_names}
            terms, times = (column[c].flatten().to_numpy() for c in ("terms", "times"))
            bounds = np.concatenate([[0], np.cumsum(column["terms"].value_lengths().to_numpy())])
            length = 50 + 50 * column["n_terms"].to_numpy() * n_docs // n_terms
            times = times.astype(np.int64)
            impacts = weights[terms] * (10**9 * times // (1000 * times + 20 * np.repeat(length, np.diff(bounds))))
            lists = ImpactLists(terms, impacts, bounds, len(weights))
            known = column["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            ids = column["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            for q, (_, query) in enumerate(queries):
                least = int(top[q][0][-1]) if len(top[q][0]) == k else 1
                documents, scores = lists.search(query, least, k)
                joined = [np.concatenate(x) for x in zip(top[q], (scores, ids[documents], known[documents]))]
                order = np.lexsort((joined[1], ~joined[2], -joined[0]))[:k]
                top[q] = tuple(x[order] for x in joined)

        block, size = [], 0
        for batch in batches:
            block.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                rank(block)
                block, size = [], 0
        if size:
            rank(block)
        for (item_id, _), (scores, ids, known) in zip(queries, top):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_id] * len(scores), pa.int64()), pa.array(ids, mask=~known), pa.array(scores)],
                names=["item_id", "doc_id", "score"],
            )

    return search


def _found(docs: DataFrame, block: list, k: int) -> DataFrame:
    """The best documents of each task for a block of queries."""
    vocabulary = np.unique(np.concatenate([np.array(row.terms, np.int64) for row in block] + [np.zeros(1, np.int64)]))
    index = checkpointed(
        docs.select("doc_id", "text").mapInArrow(
            _postings(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>"
        )
    )
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    queries = [(row.item_id, np.searchsorted(vocabulary, np.array(row.terms, np.int64))) for row in block]
    return index.mapInArrow(_searcher(queries, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for each of ``queries``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII digits, letters and other non-ASCII characters, with A-Z in
    lower case. A document scores by the terms it shares with the query: rare terms and
    frequent ones in the document count more, as in BM25, but in whole numbers, so that
    results are the same on every run. Only scores above 0 are returned; equal scores
    are ranked by the smaller doc_id, rows without one last.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``. Rows with
    the same item_id are one query; each row of ``docs`` is a document. Null and empty
    texts have no terms.

    The documents are read once for each ``QUERY_TERMS`` terms of all queries. Only counts
    of the queries' terms are kept of them. Each task searches its own documents, and
    at most ``k`` finds per query and task are shuffled.
    """
    found = [_found(docs, block, k) for block in _query_blocks(queries)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")]
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(FIND_GROUPS))
    of_group = Window.partitionBy("item_id", group).orderBy(*best_first)
    of_query = Window.partitionBy("item_id").orderBy(*best_first)
    return (
        reduce(DataFrame.union, found)
        .withColumn("rank", F.row_number().over(of_group))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(of_query))
        .where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each item of ``benchmark``, to find leaked test questions."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return search_documents(docs, items)
