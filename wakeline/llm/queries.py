"""Named queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions import named
from wakeline.llm import jaccard_join, mixing, vector_search
from wakeline.llm.frames import read_corpus_table
from wakeline.llm.licences import scan_licences
from wakeline.llm.line_dedup import remove_repeated_chunks
from wakeline.llm.packing import pack_documents
from wakeline.llm.personal_data import find_personal_data
from wakeline.llm.quality_classifier import classify_quality
from wakeline.llm.quality_rules import METRIC_COLUMNS, assess_quality
from wakeline.llm.settings import (
    MIX_RECIPE,
    SOURCE_WEIGHTS,
    URL_RULES,
    training_vocabulary,
)
from wakeline.llm.url_filter import classify_urls

REPORTED_KINDS = ("email", "ip", "card", "phone")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using the crawl's host and path rules and an optional URL blocklist."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["verdict", "host", "path"])
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, rules, pages.limit(0) if blocked is None else blocked)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    vocabulary = training_vocabulary()
    id_type = vocabulary.id_type

    @F.arrow_udf("BIGINT")
    def checksum(chunks: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids, id_type).astype("<u4") for ids in chunks.to_pylist()
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    packed_df = pack_documents(_read_texts(spark, data_dir), vocabulary).withColumn(
        "ids_crc32", checksum("ids")
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words selected from each document for the training mix, with their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_RECIPE
    )
    return plan.selection().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(_read_texts(spark, data_dir)).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and offsets for each document, without exposing the matched values."""

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in REPORTED_KINDS
    }
    reported_spans = format_spans(f"filter(spans, s -> s.kind IN {REPORTED_KINDS})")
    summary_cols = named(
        **counts,
        base_sha256=f"sha2({reported_spans}, 256)",
        spans=format_spans("spans"),
    )
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id", *summary_cols
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    removal_cols = named(removed_lines="size(array_compact(line_faults))")
    quality_df = assess_quality(_read_texts(spark, data_dir))
    return quality_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "lost_share", *removal_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return jaccard_join.near_duplicate_classes(_read_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is high quality."""
    return classify_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each embedding whose id is a multiple of 100."""
    vectors = vector_search.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return vector_search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)
