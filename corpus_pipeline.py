"""From raw documents to a plan of training batches, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, whatever their names, and update ``n_chars`` when
the text changes. Empty input produces empty output, and texts are never truncated.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, size, when

from orderlake.llm.columns import unique_column_name
from orderlake.llm.credentials import redact_secrets
from orderlake.llm.packing import pack
from orderlake.llm.quality import evaluate_documents
from orderlake.llm.queries import read_documents
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.vocabulary import token_count
from orderlake.session import start_session
from orderlake.sources.filesystem import Location
from orderlake.sources.folders import drafting
from orderlake.sources.scratch import releasing_scratch, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host.

    Null and empty texts are dropped as too short. Documents without a source are checked against
    document-level rules only. Duplicate rows are either all kept or all dropped.
    """
    quality_col = unique_column_name(docs, "quality")
    return (
        evaluate_documents(docs, output=quality_col)
        .filter(col(quality_col).kept)
        .drop(quality_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Null and empty texts form a single cluster. A null ``doc_id`` sorts last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that also occur in a document with a smaller ``doc_id``.

    Documents left with no words after removal are dropped. Null and empty texts pass through
    unchanged, rows with the same ``doc_id`` are not deduplicated against each other, and a null
    ``doc_id`` sorts last.
    """
    repeats_col = unique_column_name(docs, "repeats")
    is_unchanged = size(col(repeats_col).removed) == 0
    deduped_text = col(repeats_col).kept
    # Drop rows with explode: a filter would be pushed down and evaluate the deduplication twice.
    texts = when(is_unchanged, array("text")).when(
        deduped_text.rlike(r"\S"), array(deduped_text)
    )
    deduped_docs = remove_repeats(docs, output=repeats_col).withColumn(
        repeats_col, explode(texts)
    )
    return _replace_text(deduped_docs, col(repeats_col)).drop(repeats_col)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text stays null."""
    return _replace_text(docs, redact_secrets("text"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign each row's token sequences to batch slots.

    Token counts include an end-of-document token, so a null or empty text counts as one token.
    """
    return pack(docs.select("doc_id", (token_count("text") + 1).alias("n_tokens")))


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    new_text_col = unique_column_name(docs, "new_text")
    updates = {"text": col(new_text_col)}
    if "n_chars" in docs.columns:
        is_changed = col(new_text_col) != col("text")
        updates["n_chars"] = when(is_changed, length(new_text_col)).otherwise(
            col("n_chars")
        )
    return docs.withColumn(new_text_col, text).withColumns(updates).drop(new_text_col)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", hide_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch plan.

    Each stage is checkpointed to ``output/NAME`` and read back, so the cleaned corpus is in
    ``output/secret_scans``. Rerunning with the same ``output`` resumes after the last completed
    stage. ``output`` defaults to a scratch directory. A stage's intermediate tables can be as
    large as the corpus, so they are deleted as soon as it completes or fails.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        target = Location(spark, output) / name
        if not target.exists():
            with releasing_scratch(spark), drafting(target) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
                staging_dir.rename(target)
        docs = spark.read.parquet(target.path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    sequences = run(start_session(), args.input, args.output)
    print(f"{sequences.count()} sequences planned in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
