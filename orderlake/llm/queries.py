"""Each corpus operator over the whole table ``documents.parquet`` of a folder."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from orderlake.llm import packing, quality, simhash
from orderlake.llm.bpe import BytePairCodec
from orderlake.llm.columns import text_or_empty
from orderlake.llm.credentials import GENERIC_RULES, find_secrets
from orderlake.llm.licenses import find_licenses
from orderlake.llm.order_minhash import signature_to_hex, order_minhash
from orderlake.llm.pseudonyms import FORMATS, pseudonymize
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.vocabulary import token_count
from orderlake.sources.scratch import scratch_folder
from orderlake.sources.tables import repartition_if_unsplittable

log = logging.getLogger(__name__)

EOS_TOKEN_ID = 2
PSEUDONYM_KEY_SETTING = "spark.orderlake.pseudonyms.secret"
_INSECURE_DEMO_KEY = "a key for trials that protects nothing"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    path = f"{folder}/documents.parquet"
    return repartition_if_unsplittable(spark.read.parquet(path), path)


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[label], span.start, span.end)
    )
    return array_join(entries, ",")


def _filter_by_kind(findings: Column, *kinds: str) -> Column:
    return F.filter(findings, lambda finding: finding.kind.isin(*kinds))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining bytes."""
    deduped = remove_repeats(
        read_documents(spark, folder).select("doc_id", "text"), as_bytes=True
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("repeats.kept")).alias("n_removed"),
        size("repeats.removed").cast("long").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets per document, with counts and a digest for the generic kinds."""
    docs = read_documents(spark, folder).select(
        "doc_id", find_secrets("text").alias("found")
    )
    findings = col("found")
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return docs.select(
        "doc_id",
        *(
            size(_filter_by_kind(findings, kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(
            _format_spans(_filter_by_kind(findings, *generic_kinds), "kind"), 256
        ).alias("base_sha256"),
        _format_spans(findings, "kind").alias("spans"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    round_trip = BytePairCodec(spark).round_trip("text").alias("trip")
    docs = read_documents(spark, folder).select("doc_id", round_trip)
    return docs.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with their spans and coverage."""
    docs = read_documents(spark, folder).select(
        "doc_id", find_licenses("text").alias("found")
    )
    return docs.select(
        "doc_id",
        size("found").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("found.license")), ",").alias("licenses"),
        coalesce(array_max("found.coverage"), lit(0.0)).alias("best_coverage"),
        _format_spans(col("found"), "license").alias("spans"),
        array_join(col("found.coverage").cast("array<string>"), ",").alias("coverages"),
    )


def token_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and read back each document's offset and checksum."""
    token_folder = scratch_folder(spark, "tokens")
    write_token_files(read_documents(spark, folder), token_folder, EOS_TOKEN_ID)
    tokens = read_token_files(spark, token_folder, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training sequence a batch and slot, counting one EOS token per document."""
    docs = read_documents(spark, folder)
    return packing.pack(
        docs.select("doc_id", (token_count("text") + 1).alias("n_tokens"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and failed rules, and whether it and its host are kept."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    evaluated = quality.evaluate_documents(docs, keep_text=False).select(
        "doc_id", "quality.*"
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit(list(quality.BASIC_RULES))).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        F.round("host_failure_rate", 9).alias("host_failure_rate"),
        "host_rejected",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    labelled = simhash.label_near_duplicates(read_documents(spark, folder))
    return labelled.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Order MinHash signature as a hex string."""
    fingerprint = signature_to_hex(order_minhash("text")).alias("fingerprint")
    return read_documents(spark, folder).select("doc_id", fingerprint)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements by kind."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    result = pseudonymize("text", (key or _INSECURE_DEMO_KEY).encode())
    docs = read_documents(spark, folder).select("doc_id", inline(array(result)))
    counts = {
        f"n_{f.kind}": size(_filter_by_kind(col("findings"), f.kind)) for f in FORMATS
    }
    return docs.select(
        "doc_id",
        "text",
        size("findings").cast("long").alias("n_replaced"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
