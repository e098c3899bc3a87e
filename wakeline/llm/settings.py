"""Configuration shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from wakeline.llm.mixing import MixConfig
from wakeline.llm.tokens import Vocabulary

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_RECIPE = MixConfig(scale=1.5, max_epochs=2)


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer used for sequence packing from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        "word_bpe_49k.json", end_id=0, by_word=True, folder=tokenizer_dir
    )
