"""Default settings shared by the built-in queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame

from lotwise.llm.bpe import Vocabulary
from lotwise.llm.mixing import MixRecipe, assign_cyclic_weights
from lotwise.llm.token_counts import WordPieces

SOURCE_WEIGHTS = (5, 2, 1)


def build_standard_recipe(docs: DataFrame) -> MixRecipe:
    """Build a recipe for a corpus-sized mix, with round-robin source weights of 5, 2 and 1 and at most three epochs."""
    return MixRecipe(assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from `tokenizer_dir`, defaulting to `TOKENIZER_DIR`."""
    return Vocabulary.read(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def load_wordpiece_vocabulary(tokenizer_dir: str | None = None) -> WordPieces:
    """Load the 32,000-token SentencePiece vocabulary from `tokenizer_dir`, defaulting to `TOKENIZER_DIR`."""
    return WordPieces.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "pass the folder that holds the tokenizer files, or set TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, filename)
