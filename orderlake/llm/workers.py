"""Helpers for running this package's NumPy and Arrow code in Spark tasks on bounded-size blocks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import scratch_folder

BLOCK_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPED = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed on them.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc in _SHIPPED or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        target = (
            Location(spark, scratch_folder(spark, "code"))
            / f"{_PACKAGE_DIR.name}-tasks.zip"
        )
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.path)
        _SHIPPED.add(sc)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Ship this package to executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF that returns one value per row.

    Only ``columns`` leave the JVM. The first must hold strings or lists, and determines how batches
    are split so that each call receives about ``BLOCK_BYTES``, or a single oversized row.
    """

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, end in iter_block_ranges(get_offsets(arrays[0]), BLOCK_BYTES):
                yield func(*(array[start:end] for array in arrays))
            pa.default_memory_pool().release_unused()

    ship_package(SparkSession.active())
    arguments = struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    return arrow_udf(apply_in_blocks, return_type)(arguments)


def iter_block_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield contiguous row ranges totalling at most ``max_size``, or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def get_offsets(array: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the array, plus the final end offset."""
    if pa.types.is_list(array.type) or pa.types.is_large_list(array.type):
        return array.offsets.to_numpy().astype(np.int64)
    return utf8_bytes(array)[1]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
