"""Every corpus subcommand, run as a user would chain them. All texts, addresses and URLs are made up for the test."""

import os
import random
import shlex
from collections import Counter

import pytest

from tests.llm.corpus import collect_by_id, documents, generate_prose, sentence
from tests.support import assert_rows, collect_records, settings
from wakeline.llm.cli import main
from wakeline.session import DEFAULT_SPARK_CONF


@pytest.fixture
def store(tmp_path):
    return lambda name, df: df.write.parquet(str(tmp_path / name))


@pytest.fixture
def run(spark, tmp_path):
    """Yield a function that runs a CLI command, expanding ~ to a temporary directory, and reads its output table."""

    def run_command(command, output):
        assert (
            main(
                shlex.split(
                    f"{command} --output ~/{output}".replace("~", str(tmp_path))
                )
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / output))

    with settings(spark, DEFAULT_SPARK_CONF):
        yield run_command


def test_converts_raw_documents_to_training_sequences(spark, store, run):
    rng = random.Random(1)
    body = generate_prose(rng)
    passage = generate_prose(rng, 30)
    paragraph = sentence(rng, 200)
    texts = [
        "Too short.",
        f"Home | News | Contact\n{body}\nWrite to kim@mail.example today.",
        passage,
        f"{generate_prose(rng, 20)}\n{passage}",
        paragraph,
        f"{paragraph} And more.",
    ]
    store(
        "raw", documents(spark, [*enumerate(texts), (6, generate_prose(rng), "forum")])
    )
    run("quality --input ~/raw", "clean")
    run("personal-data --input ~/clean --redact", "redacted")
    run("dedup-lines --input ~/redacted", "lines")
    deduped = collect_by_id(run("near-duplicates --input ~/lines", "distinct"))
    assert deduped.keys() == {1, 2, 3, 4, 6}
    assert deduped[1]["text"] == f"{body}\nWrite to [EMAIL] today."
    assert deduped[2]["text"] == passage and deduped[3]["removed_lines"] > 20
    assert all(row["n_chars"] == len(row["text"]) for row in deduped.values())

    run(
        """mix --input ~/distinct --weights '{"web": 1}' --scale 3 --max-epochs 2""",
        "mixed",
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = collect_records(
        run(
            f"pack --input ~/mixed --tokenizer {tokenizer_path} --end-id 50256",
            "sequences",
        )
    )
    assert Counter(
        doc_id for row in sequences for doc_id in row["doc_ids"]
    ) == dict.fromkeys([1, 2, 3, 4], 2)
    assert all(
        len(row["ids"]) <= 2 * 2048
        and row["ids"].endswith((50256).to_bytes(2, "little"))
        for row in sequences
    )


def test_reports_cover_every_document(spark, store, run):
    store(
        "raw",
        documents(
            spark,
            enumerate(
                ["Released under the MIT License.", "a@b.example", "A@B.example"]
            ),
        ),
    )
    store(
        "labels", spark.createDataFrame([(0, 1), (1, 0)], "doc_id BIGINT, quality INT")
    )
    expected = {
        "quality --report --min-words 5": ("kept", [True, False, False]),
        "licences": ("licence", ["MIT", None, None]),
        "personal-data": ("size(spans)", [0, 1, 1]),
        "near-duplicates --report": ("component_id", [0, 1, 1]),
        "classify --labels ~/labels": ("score BETWEEN 0 AND 1", [True] * 3),
    }
    for command, (column, values) in expected.items():
        assert_rows(
            run(f"{command} --input ~/raw", command.split()[0]).selectExpr(
                "doc_id", column
            ),
            enumerate(values),
        )


def test_urls_command_accepts_rules_or_blocklist(spark, store, run):
    urls = ["https://a.example/x", "http://www.b.example/y/?utm_source=z"]
    store(
        "pages",
        spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING"),
    )
    store(
        "rules",
        spark.createDataFrame(
            [("a.example", "/", "block")], "host STRING, path STRING, verdict STRING"
        ),
    )
    store("blocked", spark.createDataFrame([("https://b.example/y",)], "url STRING"))
    for table, verdicts in {
        "rules": ["block", "allow"],
        "blocked": ["allow", "block"],
    }.items():
        result_df = run(f"urls --input ~/pages --{table} ~/{table}", f"by_{table}")
        assert_rows(result_df.select("page_id", "verdict"), enumerate(verdicts))


def test_search_returns_top_k_neighbours(spark, store, run):
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>"
    store(
        "vectors",
        spark.createDataFrame(
            [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.5])], schema
        ),
    )
    store("queries", spark.createDataFrame([(9, [0.0, 1.0])], schema))
    result_df = run(
        "search --input ~/vectors --queries ~/queries --k 2 --scale 10", "found"
    )
    assert_rows(result_df, [(9, 1, 2, 100), (9, 2, 3, 50)])
