"""Row position bitmaps that let a rewrite locate marked rows without shuffling full rows.

Rows to change are selected using a few narrow columns. The result is encoded as one bit per row
and sent to the tasks that read the full rows. Bitmaps stay valid until their files are rewritten.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    replace,
    shiftright,
    when,
)

from orderlake.functions.columns import fingerprint, is_true
from orderlake.sources.store import BATCH

POSITION_COLUMNS = ("_file", "_block", "_row")

# A block is 1,024 consecutive rows of a file. Bitmaps for this many blocks take about 12 MB.
MAX_BROADCAST_BLOCKS = 1 << 16

_BLOCK_BITS = 10
_BLOCK_ROWS = 1 << _BLOCK_BITS


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a table scan. Relabelling a batch as revised preserves them."""
    added, revised = (lit(f"/{BATCH}={state}-") for state in ("added", "revised"))
    row_index = col("_metadata.row_index")
    position_exprs = {
        "_file": replace("_metadata.file_path", added, revised),
        "_block": shiftright(row_index, _BLOCK_BITS),
        "_row": (row_index % _BLOCK_ROWS).cast("int"),
    }
    return scan_df.withColumns(position_exprs).withColumn(
        "_file", fingerprint(["_file"])
    )


def build_block_bitmaps(places: DataFrame, *keep: str) -> DataFrame:
    """Aggregate row positions into a bitmap per block, retaining file-level ``keep`` columns."""
    mask = call_function("shiftleft", lit(1).cast("long"), col("_row") % 64)
    words = (bit_or(when(_word() == i, mask)) for i in range(_BLOCK_ROWS // 64))
    return places.groupBy(*keep, "_file", "_block").agg(array(*words).alias("_words"))


def with_marked_flag(scan_df: DataFrame, bitmaps_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column flagging marked rows. The bitmaps are broadcast if small enough."""
    bitmaps_df = bitmaps_df.select("_file", "_block", "_words")
    if bitmaps_df.count() <= MAX_BROADCAST_BLOCKS:
        bitmaps_df = broadcast(bitmaps_df)
    joined_df = with_row_positions(scan_df).join(
        bitmaps_df, ["_file", "_block"], "left"
    )
    bit = bit_get(get("_words", _word()), col("_row") % 64)
    return joined_df.withColumn(name, is_true(bit == 1)).drop(
        *POSITION_COLUMNS, "_words"
    )


def group_marked_batches(bitmaps_df: DataFrame) -> Iterator[list[str]]:
    """Yield the batches with marked rows, grouped so their bitmaps fit the broadcast limit."""
    group, group_block_count = [], 0
    for batch, block_count in sorted(bitmaps_df.groupBy(BATCH).count().collect()):
        if group and group_block_count + block_count > MAX_BROADCAST_BLOCKS:
            yield group
            group, group_block_count = [], 0
        group.append(batch)
        group_block_count += block_count
    if group:
        yield group


def _word() -> Column:
    return shiftright("_row", 6)
