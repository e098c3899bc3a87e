"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. The quality rules filter out null, empty and short texts, and the near-duplicate stage drops
duplicate rows; each operator documents how it handles such rows if it receives them. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import mixing
from wakeline.llm.frames import (
    pack_columns,
    read_corpus_table,
    refresh_char_counts,
    unpack_columns,
)
from wakeline.llm.jaccard_join import drop_near_duplicates
from wakeline.llm.line_dedup import remove_repeated_chunks
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality_rules import filter_by_quality
from wakeline.llm.settings import MIX_RECIPE, SOURCE_WEIGHTS, training_vocabulary
from wakeline.llm.text import has_word
from wakeline.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return refresh_char_counts(filter_by_quality(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left with no words as a result."""
    packed_df = pack_columns(docs, doc_id="doc_id", text="text").withColumnRenamed(
        "carried", "original"
    )
    deduped_df = remove_repeated_chunks(packed_df).filter(
        f"removed_chunks = 0 OR {has_word('text')}"
    )
    return refresh_char_counts(
        unpack_columns(deduped_df.withColumnRenamed("original", "carried"), "text")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target weight, preserving document IDs."""
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_RECIPE
    )
    return mixing.mixed_documents(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece, with its token ``ids``, to a position in a training sequence."""
    return pack_documents(docs, training_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
