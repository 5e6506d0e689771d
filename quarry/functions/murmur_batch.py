"""Vectorised MurmurHash3 (x86, 32-bit) over Arrow batches of keys, for many seeds at once.

Used inside Spark tasks (``mapInArrow``) where one key set is hashed under many
seeds: the seed-dependent fold is a tight loop that Spark's interpreted
higher-order functions run slowly, while NumPy runs it over a whole
(seeds × keys) block per instruction. Spark still partitions the keys and
merges the per-task results; this module only does the per-batch arithmetic.
All arithmetic is on ``uint32`` arrays, whose multiplication wraps mod 2^32.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quarry.functions.murmur import C1, C2, FMIX1, FMIX2, H_ADD, H_MUL, ROT_H, ROT_K

U32 = np.uint32


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << U32(r)) | (x >> U32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * U32(C1)
    k = _rotl(k, ROT_K)
    return k * U32(C2)


def _fmix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> U32(16))
    h = h * U32(FMIX1)
    h = h ^ (h >> U32(13))
    h = h * U32(FMIX2)
    return h ^ (h >> U32(16))


class KeyBlocks:
    """Seed-independent part of the hash for a batch of keys, sorted by block count.

    ``blocks[b]`` holds the mixed block ``b`` of the keys that have more than ``b``
    full blocks; those keys form a prefix of the sorted order.
    """

    def __init__(self, keys: pa.Array):
        arr = keys.cast(pa.large_binary())
        n = len(arr)
        bufs = arr.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset : arr.offset + n + 1]
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        starts = offsets[:-1]
        lengths = offsets[1:] - starts
        nblocks = lengths // 4
        order = np.argsort(-nblocks, kind="stable")
        self.order = order
        self.n = n
        self.starts = starts[order]
        self.lengths = lengths[order]
        self.nblocks = nblocks[order]
        self.blocks = []
        max_blocks = int(self.nblocks[0]) if n else 0
        # counts[b] = keys with more than b blocks (a prefix, since sorted descending)
        self.counts = [int(np.searchsorted(-self.nblocks, -b, side="left")) for b in range(max_blocks)]
        for b in range(max_blocks):
            cnt = self.counts[b]
            pos = self.starts[:cnt] + 4 * b
            word = (
                data[pos].astype(U32)
                | (data[pos + 1].astype(U32) << U32(8))
                | (data[pos + 2].astype(U32) << U32(16))
                | (data[pos + 3].astype(U32) << U32(24))
            )
            self.blocks.append(_mix_k(word))
        tail_len = self.lengths - 4 * self.nblocks
        tail_start = self.starts + 4 * self.nblocks
        tail = np.zeros(n, dtype=U32)
        for i in range(3):
            has = tail_len > i
            tail[has] |= data[tail_start[has] + i].astype(U32) << U32(8 * i)
        self.tail = _mix_k(tail)
        self.length = self.lengths.astype(U32)

    def hash(self, seeds: np.ndarray) -> np.ndarray:
        """Hashes of every key under every seed: shape (len(seeds), n), in sorted key order."""
        h = np.repeat(seeds.astype(U32)[:, None], self.n, axis=1)
        for b, k in enumerate(self.blocks):
            cnt = self.counts[b]
            x = h[:, :cnt] ^ k[None, :]
            x = _rotl(x, ROT_H)
            h[:, :cnt] = x * U32(H_MUL) + U32(H_ADD)
        h ^= self.tail[None, :]
        h ^= self.length[None, :]
        return _fmix(h)


def murmur3_batch(keys: pa.Array, seed: int) -> np.ndarray:
    """Hashes of ``keys`` (UTF-8 strings) for one seed, in input order, as uint32."""
    kb = KeyBlocks(keys)
    sorted_h = kb.hash(np.array([seed & 0xFFFFFFFF], dtype=np.uint64))[0]
    out = np.empty(kb.n, dtype=U32)
    out[kb.order] = sorted_h
    return out


def bit_length(w: np.ndarray) -> np.ndarray:
    """Significant bits of each unsigned value (0 for 0); exact below 2^53."""
    return np.frexp(w.astype(np.float64))[1].astype(np.int64)


def seed_sweep_partition(batches, base: int, n_seeds: int, m: int, seed_chunk: int = 256, key_chunk: int = 4096):
    """``mapInArrow`` body: partial registers ``(idx, j, r)`` of this task's keys for every seed.

    Registers are reduced to their maximum within the task, so a task emits at
    most ``n_seeds * m`` rows, whatever its number of keys; rows with r = 0 are
    left out because an absent register counts as 0.
    """
    log2m = m.bit_length() - 1
    regs = np.zeros(n_seeds * m, dtype=np.int8)
    seeds_all = (np.uint64(base) + np.arange(n_seeds, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)
    for batch in batches:
        col = batch.column(0)
        for k0 in range(0, len(col), key_chunk):
            kb = KeyBlocks(col.slice(k0, key_chunk))
            if kb.n == 0:
                continue
            for s0 in range(0, n_seeds, seed_chunk):
                seeds = seeds_all[s0 : s0 + seed_chunk]
                h = kb.hash(seeds)
                j = (h & U32(m - 1)).astype(np.int64)
                w = h >> U32(log2m) if log2m < 32 else np.zeros_like(h)
                r = np.where(w == 0, 0, (32 - log2m) - bit_length(w) + 1).astype(np.int8)
                flat = (np.arange(s0, s0 + len(seeds), dtype=np.int64)[:, None] * m + j).ravel()
                np.maximum.at(regs, flat, r.ravel())
    nz = np.nonzero(regs)[0]
    if len(nz):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array((nz // m).astype(np.int32)),
                pa.array((nz % m).astype(np.int64)),
                pa.array(regs[nz].astype(np.int32)),
            ],
            names=["idx", "j", "r"],
        )
