"""Order MinHash: signatures that reflect edit distance as well as shared vocabulary.

Based on Marcais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
tagged with its occurrence index, so repeats are counted. Each signature slot selects the smallest
few tagged k-mers under its own permutation, sorts them by text position and hashes the tuple.
Two texts match in a slot only if they select the same k-mers in the same order.

The permutations are rotations of a single hash, so the k-mers are hashed and sorted once into a
hash ring, and each slot takes those following its starting point. This costs O(n log n) per text
regardless of the number of slots. Only row-level SQL functions are used, so there is no shuffle.

Null, empty and blank texts share one signature. A text shorter than k forms a single k-mer, and a
text with too few k-mers uses all of them. Texts are not truncated, and identical texts get
identical signatures. Hash ties are broken by position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlake.functions.columns import as_column
from orderlake.llm.columns import (
    count_below,
    indexes,
    let,
    long_array,
    find_matches,
    text_or_empty,
)

NUM_SLOTS = 64
KMERS_PER_SLOT = 2
KMER_TOKENS = 2

# A token is a word, a chunk of a very long word, or one character of a script without spaces.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿"
TOKEN_PATTERN = (
    rf"[^\x09-\x20{_UNSPACED_SCRIPT_RANGES}]{{1,24}}+|[{_UNSPACED_SCRIPT_RANGES}]"
)

# Pack the hash and position into one bigint so that sorting compares primitives. The position
# bits are enough to index every token of any Spark string.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def order_minhash(
    text: Column | str,
    slots: int = NUM_SLOTS,
    picks: int = KMERS_PER_SLOT,
    kmer_tokens: int = KMER_TOKENS,
) -> Column:
    """Compute the Order MinHash signature of a text as an array of ``slots`` integers."""
    if min(slots, picks, kmer_tokens) < 1:
        raise ValueError("slots, picks and k-mers must have a size of at least 1")
    ring_points = long_array(
        [(slot << 64) // slots - (1 << 63) for slot in range(slots)]
    )

    def build_sorted_kmers(tokens: Column) -> Column:
        def hash_kmer(start: Column) -> Column:
            token_cols = (get(tokens, start + offset) for offset in range(kmer_tokens))
            return _pack_hash_position(xxhash64(*token_cols), start)

        num_kmers = greatest(size(tokens) - kmer_tokens + 1, lit(1))
        return sort_array(transform(indexes(num_kmers), hash_kmer))

    def build_signature(ring: Column) -> Column:
        def hash_slot(start: Column) -> Column:
            offsets = indexes(least(size(ring), lit(picks)))
            selected = transform(
                offsets, lambda offset: ring[(start + offset) % size(ring)]
            )
            by_position = transform(
                selected,
                lambda k: struct(
                    k.bitwiseAND(_POSITION_MASK), _unpack_hash(k).alias("kmer")
                ),
            )
            return F.hash(sort_array(by_position).kmer)

        return transform(
            transform(ring_points, lambda point: count_below(ring, point)), hash_slot
        )

    kmers = let(find_matches(text_or_empty(text), TOKEN_PATTERN), build_sorted_kmers)
    return let(sort_array(let(kmers, _rehash_repeated_kmers)), build_signature)


def signature_similarity(
    signature_a: Column | str, signature_b: Column | str
) -> Column:
    """Return the fraction of matching slots, from 0 to 1, or null if either signature is null."""
    slot_matches = zip_with(signature_a, signature_b, lambda left, right: left == right)
    return size(F.filter(slot_matches, lambda is_match: is_match)) / array_size(
        slot_matches
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a string with eight lowercase hex digits per slot."""
    digits = transform(as_column(signature), lambda slot: F.right(_hex(slot), lit(8)))
    return lower(array_join(digits, ""))


def _hex(number: Column) -> Column:
    return lpad(F.hex(number), 16, "0")


def _pack_hash_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return shiftright(packed, _POSITION_BITS)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeat of a k-mer with its occurrence index. ``kmers`` must be sorted.

    Equal k-mers are adjacent and in text order, so the index is the distance from the first one.
    """

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        occurrence = index - count_below(kmers, kmer.bitwiseAND(~_POSITION_MASK))
        rehashed = _pack_hash_position(
            xxhash64(_unpack_hash(kmer), occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )
        return when(
            _unpack_hash(get(kmers, index - 1)) == _unpack_hash(kmer), rehashed
        ).otherwise(kmer)

    return transform(kmers, rehash_if_repeated)
