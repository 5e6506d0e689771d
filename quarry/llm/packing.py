"""Packing tokenized documents into sequences of fixed length, in order."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.text_arrays import RollingHash, TextSlice, Words, find_words, lower_ascii, text_slices
from quarry.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Costs of a cut inside a document, in tokens of padding: after a sentence, and elsewhere.
SENTENCE_CUT, HARD_CUT = 8, 64
#: Without a sentence end for so many tokens, a document may be cut anyway.
HARD_CUT_EVERY = 256
#: Words whose token ids a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 500_000
#: Punctuation that is encoded apart from the letter before it.
WORD_ENDS = ",.;:!?"

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def part_word_ends(words: Words, data: np.ndarray) -> Words:
    """``words`` with another start at each of ``WORD_ENDS`` that follows a letter."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    cuts = np.flatnonzero(letter[:-1] & np.isin(data[1:], np.frombuffer(WORD_ENDS.encode(), np.uint8))) + 1
    cuts = cuts[~np.isin(cuts, words.starts, assume_unique=True)]
    before = np.searchsorted(cuts, np.append(words.starts, len(data))[words.bounds])
    return Words(np.sort(np.append(words.starts, cuts)), np.sort(np.append(words.ends, cuts)), words.bounds + before)


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins words across white space.

    Each different word is encoded once and then looked up by its hash. Where the
    tokenizer parts a letter from the punctuation after it, so does this, which leaves
    fewer different words.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.sentence_ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.sentence_ends[number] = token.removesuffix("</w>").endswith((".", "!", "?"))
        normalizer = self.tokenizer.normalizer
        self.folds_case = bool(normalizer) and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        split = self.tokenizer.pre_tokenizer
        self.parts_ends = bool(split) and all(len(split.pre_tokenize_str("a" + end)) == 2 for end in WORD_ENDS)
        self.keeps_letters = (
            self.folds_case
            and normalizer.normalize_str(ascii_lowercase) == ascii_lowercase
            and bool(split)
            and [part for part, _ in split.pre_tokenize_str(ascii_lowercase)] == [ascii_lowercase]
        )
        self.rolling = RollingHash()
        self.hashes, self.firsts, self.lengths = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.again, self.ids = np.empty(0, bool), np.empty(0, np.int32)

    def forget(self) -> None:
        """Keep only the words that came again after they were first seen, or none if these are most."""
        kept = np.flatnonzero(self.again) if 2 * self.again.sum() < REMEMBERED_WORDS else np.empty(0, np.int64)
        self.hashes, self.lengths, firsts = self.hashes[kept], self.lengths[kept], self.firsts[kept]
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.ids = self.ids[np.repeat(firsts - self.firsts, self.lengths) + np.arange(self.lengths.sum())]
        self.again = np.zeros(len(kept), bool)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded: list[list[int]] = [[]] * len(words)
        others = []
        model = self.tokenizer.model
        for k, word in enumerate(words):
            # The model alone is enough for plain letters, and much faster.
            if self.keeps_letters and word.isascii() and word.isalpha():
                encoded[k] = [token.id for token in model.tokenize(word)]
            else:
                others.append(k)
        for k, e in zip(others, self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)):
            encoded[k] = e.ids
        lengths = np.array([len(e) for e in encoded], np.int64)
        order = np.argsort(np.concatenate([self.hashes, hashes]), kind="stable")
        self.firsts = np.concatenate([self.firsts, len(self.ids) + np.cumsum(lengths) - lengths])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.again = np.concatenate([self.again, np.zeros(len(words), bool)])[order]
        self.ids = np.concatenate([self.ids, np.array([i for e in encoded for i in e], np.int32)])
        self.hashes = np.concatenate([self.hashes, hashes])[order]

    def encode(self, text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents, each closed by ``END_ID``, and the document bounds."""
        words = find_words(text)
        data = lower_ascii(text.data) if self.folds_case else text.data
        if self.parts_ends:
            words = part_word_ends(words, data)
        hashes, which, place = np.unique(
            self.rolling.load(data).ranges(words.starts, words.ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        known = np.isin(self.hashes, hashes, assume_unique=True)
        new = np.flatnonzero(~np.isin(hashes, self.hashes[known], assume_unique=True))
        self.again |= known
        if len(new):
            data = data.tobytes()
            spans = zip(words.starts[which[new]].tolist(), words.ends[which[new]].tolist())
            self.learn(hashes[new], [data[a:b].decode() for a, b in spans])
        entry = np.searchsorted(self.hashes, hashes)[place]
        lengths = self.lengths[entry]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.firsts[entry] - before[:-1], lengths) + np.arange(before[-1])]
        ends = before[words.bounds[1:]]
        return np.insert(ids, ends, END_ID), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def worker_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer that all tasks of this Python worker share, with the words it remembers.

    Globals of this package start empty in each task, as its functions travel with the
    tasks. The imported ``tokenizers`` module lasts as long as the worker.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("word_tokenizers", {})
    if tokenizer_file not in kept:
        kept[tokenizer_file] = WordTokenizer(tokenizer_file)
    return kept[tokenizer_file]


def allowed_cuts(ids: np.ndarray, bounds: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the token stream may be cut, and the cost of a cut there."""
    costs = np.full(len(ids) + 1, -1, np.int16)
    costs[1:][sentence_ends[ids]] = SENTENCE_CUT
    costs[bounds] = 0
    places = np.flatnonzero(costs >= 0)
    gaps = np.diff(places)
    for a, gap in zip(places[:-1][gaps > HARD_CUT_EVERY].tolist(), gaps[gaps > HARD_CUT_EVERY].tolist()):
        costs[a + HARD_CUT_EVERY : a + gap : HARD_CUT_EVERY] = HARD_CUT
    places = np.flatnonzero(costs >= 0)
    return places, costs[places]


def best_windows(places: np.ndarray, costs: np.ndarray, width: int) -> list[int]:
    """Cuts from the first place to the last with the least padding and cutting costs.

    With windows of at most ``width`` tokens, the best cost up to place p is
    ``cost(p) + width - p + min(best(q) + q)`` over places q in reach. A queue whose
    values rise gives that minimum at its front, so the work is linear in the places.
    """
    places_list, costs_list = places.tolist(), costs.tolist()
    origin = [0] * len(places_list)
    queue: deque[tuple[float, int]] = deque([(places_list[0], 0)])
    for j in range(1, len(places_list)):
        place = places_list[j]
        while places_list[queue[0][1]] < place - width:
            queue.popleft()
        value, origin[j] = queue[0]
        value += costs_list[j] + width
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(places_list) - 1]
    while cuts[-1]:
        cuts.append(origin[cuts[-1]])
    return [places_list[c] for c in reversed(cuts)]


def split_tail(start: int, end: int, width: int) -> list[int]:
    """Cuts of the last window: powers of two need no padding, if cutting costs less."""
    length = end - start
    if (width - length) * (length & (length - 1) > 0) <= HARD_CUT * (length.bit_count() - 1):
        return [end]
    parts = [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]
    return (start + np.cumsum(parts)).tolist()


def _packer(tokenizer_file: str, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(ids, bounds, doc_ids, done, totals, cuts, sequence):
        """One row per part of a document between two cuts."""
        edges = np.union1d(bounds, cuts)
        edges = edges[(edges >= cuts[0]) & (edges <= cuts[-1])]
        starts, ends = edges[:-1], edges[1:]
        doc = np.searchsorted(bounds, starts, "right") - 1
        window = np.searchsorted(cuts, starts, "right") - 1
        raw = ids.astype("<u4").tobytes()
        checksums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
        offsets = np.append(starts, ends[-1:]).astype(np.int32) - np.int32(starts[0])
        return pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(doc)),
                pa.array(starts - bounds[doc] + done[doc]),
                pa.array(ends - starts),
                pa.array(checksums, pa.int64()),
                pa.array(totals[doc]),
                pa.array(sequence + window),
                pa.array(starts - np.asarray(cuts)[window]),
                pa.ListArray.from_arrays(offsets, ids[starts[0] : ends[-1]].astype(np.int32)),
            ],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        ids, bounds, doc_ids = np.empty(0, np.int32), np.zeros(1, np.int64), pa.array([], pa.int64())
        done = totals = np.empty(0, np.int64)
        for batch in batches:
            for text in text_slices(batch.column(1)):
                new_ids, new_bounds = tokenizer.encode(text)
                names = batch.column(0).slice(text.first, text.last - text.first)
                doc_ids = pa.concat_arrays([doc_ids, names.cast(pa.int64())])
                totals = np.concatenate([totals, np.diff(new_bounds)])
                done = np.concatenate([done, np.zeros(len(names), np.int64)])
                bounds = np.concatenate([bounds, new_bounds[1:] + len(ids)])
                ids = np.concatenate([ids, new_ids])
                cuts = best_windows(*allowed_cuts(ids, bounds, tokenizer.sentence_ends), width)[:-1]
                if len(cuts) < 2:
                    continue
                yield pieces(ids, bounds, doc_ids, done, totals, cuts, sequence)
                sequence += len(cuts) - 1
                first = int(np.searchsorted(bounds, cuts[-1], "right")) - 1
                done = done[first:].copy()
                done[0] += cuts[-1] - bounds[first]
                ids, doc_ids, totals = ids[cuts[-1] :], doc_ids.slice(first), totals[first:]
                bounds = np.maximum(bounds[first:] - cuts[-1], 0)
        if len(ids):
            cuts = best_windows(*allowed_cuts(ids, bounds, tokenizer.sentence_ends), width)
            cuts[-1:] = split_tail(cuts[-2], cuts[-1], width)
            yield pieces(ids, bounds, doc_ids, done, totals, cuts, sequence)

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``sequence_tokens`` tokens, in their order.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    the token ``ids``. Each document ends with the id 1.

    Cuts lie between documents where that wastes little, else after sentences, and
    elsewhere only in long stretches without a sentence end: the best choice over all
    windows is found for each slice of text, and its last window stays open for what
    follows. Each input partition is packed by itself, so nothing is shuffled and only
    its last sequences are short; these have a power of two as length where cutting
    them costs less than padding.

    A null or empty text is the id 1 alone. Rows without or with the same doc_id are
    documents like others. The tokenizer must be one that never joins words across
    white space, and its file must be at the same path on every node.
    """
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer_file, sequence_tokens), PIECE_SCHEMA)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all ``documents`` lies in training sequences of 2048 tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, default_tokenizer()).drop("ids")
