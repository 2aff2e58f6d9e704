"""Read records from JSON files with an explicit or inferred schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from orderlake.functions import json_text
from orderlake.schemas import BOOLEAN, DOUBLE, STRING, LONG
from orderlake.sources.files import read_texts, stream_texts
from orderlake.sources.store import BATCH, KEY_RANGE

MAX_INFERRED_COLUMNS = 10_000


def parse_array_records(
    files_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``file_text`` as a single JSON array and return one row per element.

    Any other file produces no rows, even if it is partially parseable. ``keep`` lists columns of
    ``files_df`` to pass through and may include ``position``, the element's index in its array.
    """
    elements = posexplode(json_text.decode_array("file_text", schema))
    return files_df.select("*", elements.alias("position", "record")).select(
        *keep, "record.*"
    )


def parse_json_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file once, returning ``file_path`` with ``records`` or a ``problem`` code."""
    text = coalesce("file_text", lit(""))
    error_code = (
        when(col("records").isNotNull(), lit(None))
        .when(text == "", "empty")
        .when(text.rlike(r"\A\s*\["), "broken_array")
        .otherwise("not_an_array")
    )
    records = explode(array(json_text.decode_array("file_text", schema))).alias(
        "records"
    )
    return files_df.select("*", records).select(
        "file_path", error_code.alias("problem"), "records"
    )


@dataclass(frozen=True)
class JsonSource:
    """A JSON file or a directory of JSON files.

    In the ``array`` layout, each file is one JSON array, read by one task and accepted or
    rejected as a whole. The ``lines`` layout (JSON Lines) has one object per line, so files of
    any size can be split across tasks.
    """

    path: str
    layout: Literal["array", "lines"] = "array"

    def __post_init__(self):
        if self.layout not in ("array", "lines"):
            raise ValueError(f"unknown JSON layout {self.layout!r}")

    def texts(self, spark: SparkSession) -> DataFrame:
        """Read the raw text of each file or line."""
        return read_texts(spark, self.path, by_line=self.layout == "lines")

    def text_stream(self, spark: SparkSession) -> DataFrame:
        """Streaming version of ``texts``. Each file is processed once."""
        return stream_texts(spark, self.path, by_line=self.layout == "lines")

    def parse(self, raw_df: DataFrame, schema: StructType) -> DataFrame:
        """Like ``parse_json_files``, with a row per file or line. Bad lines get a null record."""
        if self.layout == "array":
            return parse_json_files(raw_df, schema)
        record = explode(array(json_text.decode_object("file_text", schema)["record"]))
        lines_df = raw_df.filter(col("file_text").rlike(r"\S")).withColumn(
            "one", record
        )
        error_code = when(col("one").isNull(), "broken_line").alias("problem")
        return lines_df.select("file_path", error_code, array("one").alias("records"))

    def decode(self, raw_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse ``raw_df`` into records. Non-object elements or lines produce all-null rows."""
        return self.parse(raw_df, schema).select(inline("records"))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read all records. If ``schema`` is omitted, infer it with an extra pass over the data."""
        raw_df = self.texts(spark)
        if schema is None:
            array_text = concat(lit("["), "file_text", lit("]"))
            arrays_df = (
                raw_df
                if self.layout == "array"
                else raw_df.withColumn("file_text", array_text)
            )
            schema = infer_schema(arrays_df)
        return self.decode(raw_df, schema)


def infer_field_types(files_df: DataFrame) -> DataFrame:
    """Infer the ``data_type`` of each top-level ``field_name`` in JSON array files.

    All values are scanned, without sampling. The type is bigint, double, boolean, array or struct
    if all non-null values fit that type, and string otherwise.
    """
    field = col("field")
    fields_df = files_df.select(
        explode(json_text.array_fields("file_text")).alias("fields")
    ).select(explode("fields").alias("field"))
    json_types_df = fields_df.select(
        json_text.field_name(field).alias("field_name"),
        json_text.field_kind(field).alias("kind"),
        field,
    )
    json_type = col("kind")
    value_type = (
        when((json_type == "integer") & ~json_text.field_overflows(field), "bigint")
        .when(json_type.isin("integer", "decimal"), "double")
        .when(json_type == "object", "struct")
        .when(json_type != "null", json_type)
    )
    value_types_df = json_types_df.select(
        "field_name", value_type.alias("value_type")
    ).distinct()
    types = array_sort(collect_set("value_type"))
    return value_types_df.groupBy("field_name").agg(
        when(size(types) == 1, get(types, 0))
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise("string")
        .alias("data_type")
    )


def infer_schema(files_df: DataFrame) -> StructType:
    """Infer a schema from JSON array files. Nested values are kept as JSON strings."""
    fields = (
        infer_field_types(files_df).orderBy("field_name").take(MAX_INFERRED_COLUMNS + 1)
    )
    if len(fields) > MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"over {MAX_INFERRED_COLUMNS} field names are too many for one table"
        )
    spark_types = {"bigint": LONG, "double": DOUBLE, "boolean": BOOLEAN}
    return StructType(
        [StructField(name, spark_types.get(dtype, STRING)) for name, dtype in fields]
    )


def parse_with_inferred_schema(files_df: DataFrame) -> DataFrame:
    """Run ``parse_array_records`` with an inferred schema, keeping each record's ``file_path``.

    Table column names are case-insensitive, so conflicting names get trailing underscores.
    """
    records_df = parse_array_records(
        files_df, infer_schema(files_df), keep=["file_path"]
    )
    column_names, used_names = [], {BATCH, KEY_RANGE}
    for name in records_df.columns:
        while name.lower() in used_names:
            name += "_"
        column_names.append(name)
        used_names.add(name.lower())
    return records_df.toDF(*column_names)
