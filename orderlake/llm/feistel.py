"""A keyed permutation of strings of symbols, built from SQL functions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

from orderlake.llm.columns import let

ROUNDS = 10
MIN_KEY_BYTES = 16

_SHA256_BLOCK = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC (RFC 2104) of a text, in lower-case hex."""
    key = hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK else key
    inner, outer = (
        lit(bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK, b"\0")))
        for pad in (0x36, 0x5C)
    )
    hashed = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, hashed), 256)


def permute(
    symbols: Column, radices: Column, tweak: Column, key: bytes, inverse: bool = False
) -> Column:
    """Map an array of numbers, each below its radix, one to one onto another such array.

    This is an alternating Feistel network whose halves are the even and the odd places. Each pass
    adds to one half, place by place and modulo the radix, numbers derived by HMAC from the other
    half. Different ``tweak``s and radices give unrelated permutations.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")

    def one_pass(state: Column, number: Column) -> Column:
        held = F.filter(state, lambda _, place: place % 2 != number % 2)
        parts = (part.cast("string") for part in (tweak, radices, number, held))

        def shifted(digest: Column) -> Column:
            def shift(symbol: Column, place: Column) -> Column:
                stream = sha2(concat(digest, place.cast("string")), 256)
                amount = conv(substring(stream, 1, 15), 16, 10).cast("long")
                moved = pmod(
                    symbol - amount if inverse else symbol + amount, radices[place]
                )
                return when(place % 2 == number % 2, moved).otherwise(symbol)

            return transform(state, shift)

        return let(hmac_sha256(key, concat_ws("|", *parts)), shifted)

    first, last = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    return aggregate(
        sequence(lit(first), lit(last)), symbols.cast("array<long>"), one_pass
    )
