"""Seeded MurmurHash3 (x86, 32-bit) of UTF-8 text as a Spark column expression.

Spark's own ``hash`` uses a fixed seed and mixes trailing bytes differently from
the standard algorithm, so the standard hash is composed here from built-in
expressions. All values are kept as unsigned 32-bit numbers inside ``bigint``:
each multiplication uses the signed 32-bit form of its constant so the product
fits a 64-bit long (no ANSI overflow), and is then masked back to 32 bits.

The hash splits into a seed-independent part (decoding and mixing each 4-byte
block, done once per key by :func:`murmur3_blocks`) and a short seed-dependent
fold (:func:`murmur3_from_blocks`). Jobs that hash one key under many seeds
compute the blocks once and fold them per seed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF

# MurmurHash3 x86_32 constants: block multipliers c1, c2; rotations 15 and 13;
# h = h * 5 + 0xe6546b64 per block; finaliser multipliers 0x85ebca6b, 0xc2b2ae35.
C1 = 0xCC9E2D51
C2 = 0x1B873593
ROT_K = 15
ROT_H = 13
H_MUL = 5
H_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35

def _signed32(value: int) -> int:
    return value - (1 << 32) if value >= (1 << 31) else value


def _mask(col: Column) -> Column:
    return col.bitwiseAND(F.lit(MASK32))


def _mul32(col: Column, const: int) -> Column:
    return _mask(col * F.lit(_signed32(const)))


def _rotl32(col: Column, bits: int) -> Column:
    return _mask(F.shiftleft(col, bits)).bitwiseOR(F.shiftright(col, 32 - bits))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body).getItem(0)


def _mix_k(k: Column) -> Column:
    return _mul32(let(_mul32(k, C1), lambda a: _rotl32(a, ROT_K)), C2)


def _fmix(h: Column) -> Column:
    def step(x: Column, shift: int) -> Column:
        return x.bitwiseXOR(F.shiftright(x, shift))

    return let(
        _mul32(step(h, 16), FMIX1),
        lambda a: let(_mul32(step(a, 13), FMIX2), lambda b: step(b, 16)),
    )


def _le_word(hex8: Column) -> Column:
    """Little-endian value of up to four bytes given as upper-case hex text."""
    swapped = F.concat(
        F.substring(hex8, 7, 2),
        F.substring(hex8, 5, 2),
        F.substring(hex8, 3, 2),
        F.substring(hex8, 1, 2),
    )
    return F.coalesce(F.conv(swapped, 16, 10).try_cast("bigint"), F.lit(0).cast("bigint"))


def murmur3_blocks(key: Column | str) -> Column:
    """Seed-independent part of the hash: mixed full blocks, mixed tail and byte length."""
    col = F.col(key) if isinstance(key, str) else key

    def build(hexed: Column) -> Column:
        full = F.regexp_extract_all(hexed, F.lit("[0-9A-F]{8}"), 0)
        tail_hex = F.substring(hexed, F.length(hexed) - F.length(hexed) % 8 + 1, 8)
        return F.struct(
            F.transform(full, lambda b: _mix_k(_le_word(b))).alias("k"),
            _mix_k(_le_word(tail_hex)).alias("tail"),
            (F.length(hexed) / 2).cast("bigint").alias("n"),
        )

    return let(F.hex(F.encode(col, "UTF-8")), build)


def murmur3_from_blocks(blocks: Column, seed: Column | int) -> Column:
    """Finish the hash of pre-mixed ``blocks`` (from :func:`murmur3_blocks`) for ``seed``."""
    seed_col = F.lit(int(seed) & MASK32).cast("bigint") if isinstance(seed, int) else _mask(seed.cast("bigint"))

    def merge(h: Column, k: Column) -> Column:
        return _mask(let(h.bitwiseXOR(k), lambda x: _rotl32(x, ROT_H)) * F.lit(H_MUL) + F.lit(H_ADD))

    def finish(h: Column) -> Column:
        return _fmix(h.bitwiseXOR(blocks.getField("tail")).bitwiseXOR(blocks.getField("n")))

    return F.aggregate(blocks.getField("k"), seed_col, merge, finish)


def murmur3_32(key: Column | str, seed: Column | int = 0) -> Column:
    """Unsigned MurmurHash3 x86 32-bit hash of the key's UTF-8 bytes; seed taken mod 2^32."""
    return let(murmur3_blocks(key), lambda b: murmur3_from_blocks(b, seed))


def hex32(h: Column) -> Column:
    """'0x' followed by eight lower-case hex digits of an unsigned 32-bit value."""
    return F.format_string("0x%08x", h)


def bit_length(w: Column) -> Column:
    """Number of significant bits of a non-negative long; 0 for 0."""
    return F.when(w == 0, F.lit(0)).otherwise(F.length(F.bin(w)))


def sketch_rank(h: Column, m: int | Column) -> Column:
    """Rank of the first 1-bit of the upper 32 - log2(m) bits of ``h``; 0 when they are all 0.

    ``m`` is the register count, a power of two, given as a number or a column.
    """
    m_col = F.lit(int(m)).cast("bigint") if isinstance(m, int) else m.cast("bigint")
    log2m = bit_length(m_col) - 1
    w = F.floor(h / m_col).cast("bigint")
    return F.when(w == 0, F.lit(0)).otherwise(F.lit(33) - log2m - bit_length(w)).cast("int")


def register_index(h: Column, m: int | Column) -> Column:
    """Register index j = h mod m for a power-of-two ``m``."""
    m_col = F.lit(int(m)).cast("bigint") if isinstance(m, int) else m.cast("bigint")
    return h.bitwiseAND(m_col - 1)


def whole_rank(h: Column) -> Column:
    """Rank of the first 1-bit over the whole 32-bit hash: 33 - bitlength(h); 0 for 0."""
    return F.when(h == 0, F.lit(0)).otherwise(F.lit(33) - bit_length(h)).cast("int")


def parse_hex_seed(text: Column | str) -> Column:
    """Seed value of '0x'-prefixed (or bare) hex text, as an unsigned 32-bit bigint; null if not hex."""
    col = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(F.lower(F.trim(col)), "^0x", "")
    # The value mod 2^32 is given by the last eight hex digits.
    low = F.when(F.length(digits) > 8, F.substring(digits, -8, 8)).otherwise(digits)
    return F.when(digits.rlike("^[0-9a-f]+$"), F.conv(low, 16, 10).try_cast("bigint"))
