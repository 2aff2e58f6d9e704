"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderlake.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Inputs that have caused bugs in tokenizers and scanners.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "ΟΔΟΣ İstanbul STRASSE straße ǅ é ́ ﬁn",
    "no break em\u0085next\x1cfile 　 wide  , end",
    "nul\0byte\0\0 and ﻿ mark",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 𝔘𝔫𝔦",
    "it's we'll 'LL don't.I'm 1,234.50; a:b?!  \n\n  trailing  ",
]

_SYLLABLES = "ka lo mi ren tu sha vo ne pri dal é ü os ti bex gur fa wy".split()


def generate_text(seed, num_words: int) -> str:
    """Generate deterministic pseudo-words; different seeds are unlikely to share a passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents_df(spark, texts, ids=None, sources=None) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    ids = ids or range(len(texts))
    sources = sources or ["host"] * len(texts)
    rows = zip(ids, texts, sources, strict=True)
    return create_literal_df(
        spark,
        [(i, t, "en", s, t and len(t) or 0) for i, t, s in rows],
        DOCUMENTS_SCHEMA,
    )


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def evaluate_on_texts(spark, column, texts) -> list:
    """Evaluate an expression over the ``text`` column and return the values in input order."""
    table = (
        make_documents_df(spark, texts)
        .select("doc_id", column.alias("value"))
        .toArrow()
    )
    return table.sort_by("doc_id")["value"].to_pylist()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample texts keyed by document ID, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }
