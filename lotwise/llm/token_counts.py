"""WordPiece token counting by greedy longest match, in linear time (based on Song et al., 2021).

The vocabulary is stored as a trie. When a character has no edge, the node's failure link gives the node to resume
from and the number of tokens completed. Matching never backtracks and never materializes the token strings.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lotwise.llm.batches import Words, map_texts, segment_sums
from lotwise.llm.documents import with_struct_fields

# Words never contain a space, so a leading space can mark word-initial pieces.
_WORD_START_MARKER = " "
_ROOT, _NO_LINK = 0, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
# Each distinct word is matched once per chunk, so large chunks are more efficient.
_CHUNK_BYTES = 1 << 22


class WordPieces:
    """A WordPiece trie with failure links, built from word-initial and continuation pieces."""

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}]
        pieces = [
            *(_WORD_START_MARKER + piece for piece in initial),
            *filter(None, continuing),
        ]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._links = [_NO_LINK] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._resume(parent, character)
                )
                self._links[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_list(
        cls, path: str | Path, continuation_prefix: str = "##"
    ) -> "WordPieces":
        """Load a vocabulary file with one piece per line, where `continuation_prefix` marks continuation pieces."""
        pieces = [
            piece
            for piece in Path(path).read_text(encoding="utf-8").split("\n")
            if piece
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(continuation_prefix)],
            [
                piece.removeprefix(continuation_prefix)
                for piece in pieces
                if piece.startswith(continuation_prefix)
            ],
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "WordPieces":
        """Load the vocabulary of a SentencePiece model, excluding control, unknown and byte pieces."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        initial = [piece[1:] for piece in pieces if piece.startswith("▁")]
        return cls(initial, [piece for piece in pieces if not piece.startswith("▁")])

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure_links = self._links
        pop_counts = self._popped
        node, num_tokens = _ROOT, 0
        for character in _WORD_START_MARKER + word:
            while (next_node := edges[node].get(character)) is None:
                num_tokens += pop_counts[node]
                if (node := failure_links[node]) == _NO_LINK:
                    return 0
            node = next_node
        while node > _ROOT:
            num_tokens += pop_counts[node]
            node = failure_links[node]
        return num_tokens if node == _ROOT else 0

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _resume(self, parent: int, character: str) -> tuple[int, int]:
        node = self._links[parent]
        pop_count = self._popped[parent]
        while node != _NO_LINK and character not in self._edges[node]:
            node, pop_count = self._links[node], pop_count + self._popped[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self._edges[node][character], pop_count)
        )


def count_tokens(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` without a shuffle, overwriting columns of the same names.

    Words are split on whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. Null or empty text has zero counts. Rows are counted independently, regardless of id.
    """

    def compute_counts(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        encoded = words.strings().dictionary_encode()
        tokens_per_word = np.fromiter(
            map(vocabulary.count, np.asarray(encoded.dictionary)), np.int32
        )[encoded.indices]
        n_known, n_unknown = (
            segment_sums(values, words.offsets)
            for values in (tokens_per_word, tokens_per_word == 0)
        )
        return pa.StructArray.from_arrays(
            [words.counts, n_known + n_unknown, n_unknown], _COUNT_COLUMNS
        )

    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return with_struct_fields(
        docs,
        map_texts(compute_counts, schema, "text", chunk_bytes=_CHUNK_BYTES),
        _COUNT_COLUMNS,
    )
