"""Corpus preparation CLI: one subcommand per operator, each reading Parquet tables and writing a Parquet table."""

from __future__ import annotations

import json
import sys
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from wakeline.cli import dispatch, build_command_parser
from wakeline.cli.options import OUTPUT_OPTION, command, write_or_show, option
from wakeline.llm import jaccard_join, mixing, packing, vector_search
from wakeline.llm.frames import refresh_char_counts
from wakeline.llm.licences import MIN_DICE, scan_licences
from wakeline.llm.line_dedup import MIN_CHUNK_LINES, remove_repeated_chunks
from wakeline.llm.personal_data import (
    MIN_SCORE,
    find_personal_data,
    redact_personal_data,
)
from wakeline.llm.quality_classifier import CoTrainingConfig, classify_quality
from wakeline.llm.quality_rules import QualityRules, assess_quality, filter_by_quality
from wakeline.llm.tokens import Vocabulary
from wakeline.llm.url_filter import classify_urls

DOCUMENTS_OPTION = option("--input", "Parquet table of documents with doc_id and text")
SEED_OPTION = option("--seed", "seed of all random choices", type=int, default=0)


@command(
    option("--input", "Parquet table of pages with page_id and url"),
    option(
        "--rules", "Parquet table of rules with host, path and verdict", default=None
    ),
    option(
        "--blocked", "Parquet table with the url of every blocked page", default=None
    ),
    OUTPUT_OPTION,
)
def urls(spark: SparkSession, args: Namespace) -> None:
    """Classify pages as allowed or blocked using host and path rules and a URL blocklist."""
    rules, blocklist = (
        spark.read.parquet(path) if path else spark.createDataFrame([], schema)
        for path, schema in (
            (args.rules, "host STRING, path STRING, verdict STRING"),
            (args.blocked, "url STRING"),
        )
    )
    write_or_show(classify_urls(spark.read.parquet(args.input), rules, blocklist), args)


@command(
    DOCUMENTS_OPTION,
    option(
        "--min-words",
        "reject shorter documents",
        type=int,
        default=QualityRules.min_words,
    ),
    option(
        "--max-lost-share",
        "reject documents that lose more",
        type=float,
        default=QualityRules.max_lost_share,
    ),
    option(
        "--report",
        "keep every document, and add its measures and verdict",
        action="store_true",
    ),
    OUTPUT_OPTION,
)
def quality(spark: SparkSession, args: Namespace) -> None:
    """Remove non-prose lines and drop documents that lose too much content as a result."""
    docs = spark.read.parquet(args.input)
    rules = QualityRules(min_words=args.min_words, max_lost_share=args.max_lost_share)
    write_or_show(
        (
            assess_quality(docs, rules)
            if args.report
            else refresh_char_counts(filter_by_quality(docs, rules))
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--labels", "Parquet table with doc_id and quality, 0 or 1, for some documents"
    ),
    option(
        "--max-labelled",
        "the most labelled rows that a fit sees",
        type=int,
        default=CoTrainingConfig.max_labelled,
    ),
    SEED_OPTION,
    OUTPUT_OPTION,
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on a small labelled set and predict each document's probability of being high quality."""
    config = CoTrainingConfig(max_labelled=args.max_labelled, seed=args.seed)
    write_or_show(
        classify_quality(
            spark.read.parquet(args.input), spark.read.parquet(args.labels), config
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--min-score", "ignore matches that score less", type=float, default=MIN_SCORE
    ),
    option(
        "--redact", "replace what is found by the name of its kind", action="store_true"
    ),
    OUTPUT_OPTION,
)
def personal_data(spark: SparkSession, args: Namespace) -> None:
    """Detect or redact personal data (PII) such as addresses and card numbers."""
    docs = spark.read.parquet(args.input)
    if args.redact:
        write_or_show(
            refresh_char_counts(redact_personal_data(docs, min_score=args.min_score)),
            args,
        )
    else:
        write_or_show(find_personal_data(docs, min_score=args.min_score), args)


@command(
    DOCUMENTS_OPTION,
    option("--min-dice", "how close a match must be", type=float, default=MIN_DICE),
    OUTPUT_OPTION,
)
def licences(spark: SparkSession, args: Namespace) -> None:
    """Detect the licences declared in each document."""
    write_or_show(
        scan_licences(spark.read.parquet(args.input), min_dice=args.min_dice), args
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--min-lines", "the fewest lines in a chunk", type=int, default=MIN_CHUNK_LINES
    ),
    OUTPUT_OPTION,
)
def dedup_lines(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence."""
    write_or_show(
        refresh_char_counts(
            remove_repeated_chunks(
                spark.read.parquet(args.input), min_lines=args.min_lines
            )
        ),
        args,
    )


@command(
    DOCUMENTS_OPTION,
    option(
        "--width",
        "words per shingle",
        type=int,
        default=jaccard_join.SimilarityConfig.width,
    ),
    option(
        "--percent",
        "the Jaccard similarity that links",
        type=int,
        default=jaccard_join.SimilarityConfig.percent,
    ),
    option(
        "--report",
        "give every document's class instead of the documents that stay",
        action="store_true",
    ),
    OUTPUT_OPTION,
)
def near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of exact and near duplicates."""
    operator = (
        jaccard_join.near_duplicate_classes
        if args.report
        else jaccard_join.drop_near_duplicates
    )
    write_or_show(
        operator(
            spark.read.parquet(args.input),
            jaccard_join.SimilarityConfig(args.width, args.percent),
        ),
        args,
    )


@command(
    option("--input", "Parquet table of documents with doc_id, text and source"),
    option(
        "--weights",
        'weights by source as {"web": 3, "books": 1}; other sources are left out',
        type=json.loads,
    ),
    option(
        "--scale",
        "size of the mix as a multiple of the corpus",
        type=float,
        default=mixing.MixConfig.scale,
    ),
    option(
        "--max-epochs",
        "the most passes over a source",
        type=int,
        default=mixing.MixConfig.max_epochs,
    ),
    SEED_OPTION,
    OUTPUT_OPTION,
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Downsample or upsample whole documents to match each source's target weight."""
    docs = spark.read.parquet(args.input)
    weight_rows = [(source, float(weight)) for source, weight in args.weights.items()]
    weights = spark.createDataFrame(weight_rows, "source STRING, weight DOUBLE")
    plan = mixing.plan_mix(
        docs, weights, mixing.MixConfig(args.scale, args.max_epochs, seed=args.seed)
    )
    write_or_show(mixing.mixed_documents(docs, plan), args)


@command(
    DOCUMENTS_OPTION,
    option("--tokenizer", "JSON file of the tokenizers library", type=Path),
    option("--end-id", "the id that follows every document", type=int),
    option(
        "--length",
        "the most tokens in a sequence",
        type=int,
        default=packing.SEQUENCE_LENGTH,
    ),
    option(
        "--by-word",
        "encode each distinct word once; for tokenizers that drop white space",
        action="store_true",
    ),
    SEED_OPTION,
    OUTPUT_OPTION,
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents and pack them into training sequences, one per row."""
    vocabulary = Vocabulary.load(
        args.tokenizer.name, args.end_id, args.by_word, str(args.tokenizer.parent)
    )
    segments = packing.pack_documents(
        spark.read.parquet(args.input), vocabulary, args.length, args.seed
    )
    write_or_show(packing.assemble_sequences(segments), args)


@command(
    option("--input", "Parquet table of candidates with vec_id and embedding"),
    option(
        "--queries",
        "Parquet table of the same form; a query never finds its own vec_id",
    ),
    option("--k", "matches per query", type=int, default=10),
    option(
        "--scale",
        "components are multiplied by this and rounded down",
        type=int,
        default=1024,
    ),
    OUTPUT_OPTION,
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Find the top-k candidates for each query by inner product."""
    quantized_dfs = (
        vector_search.quantize(spark.read.parquet(path), args.scale)
        for path in (args.queries, args.input)
    )
    write_or_show(vector_search.top_k(*quantized_dfs, args.k), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    return dispatch(
        build_command_parser(
            "wakeline.llm", "Prepare a text corpus for training.", sys.modules[__name__]
        ),
        argv,
    )
