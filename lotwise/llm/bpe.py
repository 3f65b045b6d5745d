"""Byte-level BPE, with merging and decoding implemented as Spark higher-order functions.

Each distinct word in the corpus is encoded once by folding the ranked merges over its bytes, with pair ranks
looked up in a literal map. Shuffling one row per word occurrence would cost more than the merging itself, so
documents are shuffled in compressed blocks. Each block requests only its distinct words, which also prevents skew
from frequent words, and assembles its documents' token ids from the responses.
"""

import heapq
import json
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lotwise.functions.columns import ColumnOrName, let
from lotwise.llm.batches import (
    chunks,
    batch_by_size,
    lengths_to_offsets,
    hash_spans,
    to_byte_buffer,
    to_list_array,
    to_string_array,
)
from lotwise.llm.documents import or_empty, total_text_bytes

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pair of adjacent pieces is packed into one integer with three bit fields: rank, left id and right id. Ranks are
# offset to be negative, so the minimum pair merges next and unmergeable pairs are non-negative.
_ID_BITS = 21
_BOUNDARY_ID = _ID_MASK = 2**_ID_BITS - 1
_PAIR_MASK = 2 ** (2 * _ID_BITS) - 1
# Spark map lookups are linear scans, so the ranks are sharded across a prime number of small maps.
_NUM_RANK_MAPS = 65_521
# Target bytes of input text per document block and per word bucket.
_BLOCK_BYTES, _BUCKET_BYTES = 40 << 20, 16 << 20
# Key of the documents in a block's `parts` map. All other keys are word buckets.
_DOCUMENTS_BUCKET = -1
# The fold is quadratic in word length. Longer words use an equivalent heap-based merge.
_MAX_FOLD_LENGTH = 256


@dataclass(frozen=True)
class Vocabulary:
    """BPE pieces ordered by rank, which is also their token id, and the pre-tokenization pattern.

    Like all common patterns, `pattern` must end a word wherever a space follows a visible character.
    """

    pieces: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if (
            len({piece for piece in self.pieces if len(piece) == 1}) < 256
            or len(self.pieces) > _BOUNDARY_ID
        ):
            raise ValueError(
                f"a byte-level vocabulary needs a piece for every byte, and at most {_BOUNDARY_ID} in all"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded piece and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        pieces_by_rank = {int(rank): b64decode(piece) for piece, rank in lines}
        return cls(
            [pieces_by_rank.get(rank, b"") for rank in range(max(pieces_by_rank) + 1)],
            pattern,
        )

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from piece to rank."""
        return {piece: rank for rank, piece in enumerate(self.pieces) if piece}


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning the `keep` columns and `token_ids`.

    A null or empty text produces no token ids. Rows are encoded independently, so duplicate rows and null ids are
    preserved. Other columns are ignored.
    """
    input_df = docs.select(F.struct(*keep).alias("row"), or_empty("text").alias("text"))
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_text_bytes(input_df) // _BUCKET_BYTES,
    )
    # Sort so that blocks are deterministic across task retries. All parts of a block share one column, so both
    # consumers below need the same shuffle and Spark reuses the exchange.
    blocks_df = (
        input_df.sortWithinPartitions(F.xxhash64("text"), F.to_json("row"))
        .mapInArrow(
            lambda batches: _build_blocks(batches, vocabulary.pattern, num_buckets),
            "block long, parts map<int, binary>",
        )
        .repartition("block")
    )
    requests_df = blocks_df.select(
        "block", F.explode_outer("parts").alias("bucket", "words")
    ).where("bucket >= 0")
    documents_df = blocks_df.select(
        "block", F.col("parts")[_DOCUMENTS_BUCKET].alias("documents")
    )
    output_schema = StructType([input_df.schema["row"]]).add(
        "token_ids", ArrayType(IntegerType())
    )
    cogrouped = documents_df.groupBy("block").cogroup(
        _encode_word_requests(requests_df, vocabulary).groupBy("asker")
    )
    return cogrouped.applyInArrow(_assemble_token_ids, output_schema).select(
        "row.*", "token_ids"
    )


def decode(token_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
    return concat_pieces(token_ids, vocabulary.pieces)


def concat_pieces(token_ids: ColumnOrName, pieces: Iterable[bytes]) -> Column:
    """Look up the binary piece for each token id and concatenate the results."""
    # One JSON string is far faster to send to Spark than a literal per piece, and constant-folds to the same array.
    pieces_array = F.from_json(
        F.lit(json.dumps([b64encode(piece).decode() for piece in pieces])),
        "array<binary>",
    )
    # `concat_ws` only accepts string arrays. Casting to and from binary preserves every byte, even invalid UTF-8.
    lookup_table = pieces_array.cast("array<string>")
    return F.concat_ws(
        "", F.transform(token_ids, lambda token_id: F.get(lookup_table, token_id))
    ).cast("binary")


def merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word of any length, merging the lowest-ranked pair first and the leftmost on ties."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if (
            0 < middle < len(word)
            and (piece := word[start_by_end[middle] : end_by_start[middle]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[piece], start_by_end[middle], middle, end_by_start[middle])
            )

    for middle in range(1, len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _encode_word_requests(requests_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each request's words, returning their flattened token `ids` and per-word token `counts`."""

    def deduplicate_words(bucket: pa.Table) -> pa.Table:
        requested_words = [
            _deserialize_table(words)["word"].combine_chunks()
            for words in bucket["words"]
        ]
        words, word_indices = _dictionary_encode(requested_words)
        columns = {
            "asker": bucket["block"].combine_chunks(),
            "bucket": bucket["bucket"].combine_chunks(),
        }
        columns["places"] = to_list_array(
            word_indices.combine_chunks(),
            lengths_to_offsets(list(map(len, requested_words))),
        )
        row = {"words": _initial_token_ids(words, vocabulary.ranks())}
        row["requests"] = pa.record_batch(columns).to_struct_array()
        return pa.table(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in row.items()
            }
        )

    def encode_words(rank_maps: Column) -> Column:
        def add_rank(pair: Column) -> Column:
            return F.coalesce(rank_maps[pair % _NUM_RANK_MAPS][pair], pair)

        def encode_word(word: Column) -> Column:
            return F.when(
                F.size(word) <= _MAX_FOLD_LENGTH, _apply_merges(word, add_rank)
            ).otherwise(word)

        return F.transform("words", encode_word)

    def build_responses(encoded_words: Column) -> Column:
        def build_response(request: Column) -> Column:
            ids = F.flatten(
                F.transform(request["places"], lambda index: encoded_words[index])
            )
            counts = F.transform(
                request["places"], lambda index: F.size(encoded_words[index])
            )
            return F.struct(request["asker"], request["bucket"], ids, counts)

        return F.transform("requests", build_response)

    schema = "words array<array<int>>, requests array<struct<asker: long, bucket: int, places: array<int>>>"
    responses = F.inline_outer(
        let(
            let(F.transform("ranked_pairs", _index_by_pair), encode_words),
            build_responses,
        )
    )
    return (
        requests_df.groupBy("bucket")
        .applyInArrow(deduplicate_words, schema)
        .withColumn(
            "ranked_pairs", _build_rank_entries(requests_df.sparkSession, vocabulary)
        )
        .select(responses.alias("asker", "bucket", "ids", "counts"))
    )


def _apply_merges(word: Column, add_rank: Callable[[Column], Column]) -> Column:
    """Merge a word's byte ids into token ids. Each step merges the lowest-ranked pair and updates its neighbors."""

    def pack_pair(left: Column, right: Column) -> Column:
        return F.shiftleft(left, _ID_BITS).bitwiseOR(right)

    def unpack_field(packed: Column, field_index: int) -> Column:
        return (
            F.shiftright(packed, field_index * _ID_BITS) if field_index else packed
        ).bitwiseAND(_ID_MASK)

    def merge_min_pair(pairs: Column, _: Column) -> Column:
        def merge_at(index: Column) -> Column:
            merged_id = unpack_field(pairs[index], 2)
            new_pairs = F.array(
                pack_pair(unpack_field(pairs[index - 1], 1), merged_id),
                pack_pair(merged_id, unpack_field(pairs[index + 1], 0)),
            )
            return _concat_arrays(
                F.slice(pairs, 1, index - 1),
                F.transform(new_pairs, add_rank),
                F.slice(pairs, index + 3, _BOUNDARY_ID),
            )

        min_pair = F.array_min(pairs)
        return F.when(
            min_pair < 0,
            let(F.array_position(pairs, min_pair).cast("int") - 1, merge_at),
        ).otherwise(pairs)

    def extract_token_ids(pairs: Column) -> Column:
        return F.transform(
            F.slice(pairs, 2, _BOUNDARY_ID),
            lambda packed: unpack_field(packed, 1).cast("int"),
        )

    sentinel = F.array(F.lit(_BOUNDARY_ID))
    adjacent_pairs = F.zip_with(
        _concat_arrays(sentinel, word),
        _concat_arrays(word, sentinel),
        lambda left, right: pack_pair(left.cast("long"), right),
    )
    return F.aggregate(
        word, F.transform(adjacent_pairs, add_rank), merge_min_pair, extract_token_ids
    )


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays without `concat`, which is several times slower inside a lambda."""
    return F.flatten(F.array(*arrays))


def _build_rank_entries(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build the rank map entries: every pair of pieces that concatenates to another piece, with that piece's rank.

    Spark replaces this scalar subquery with a literal at runtime. An inline literal would add megabytes to the
    plan, which is rendered again at every adaptive query execution (AQE) step.
    """
    ranks = vocabulary.ranks()
    shards = [[] for _ in range(_NUM_RANK_MAPS)]
    for piece, rank in ranks.items():
        for split_pos in range(1, len(piece)):
            if piece[:split_pos] in ranks and piece[split_pos:] in ranks:
                pair = ranks[piece[:split_pos]] << _ID_BITS | ranks[piece[split_pos:]]
                shards[pair % _NUM_RANK_MAPS].append(
                    (rank - 2**_ID_BITS) << 2 * _ID_BITS | pair
                )
    return spark.createDataFrame(
        pa.table({"maps": pa.array([shards], pa.list_(pa.list_(pa.int64())))})
    ).scalar()


def _index_by_pair(entries: Column) -> Column:
    return F.map_from_arrays(
        F.transform(entries, lambda entry: entry.bitwiseAND(_PAIR_MASK)), entries
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    docs = (batch[rows] for batch in batches for rows in chunks(batch["text"]))
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        batch_by_size(docs, lambda chunk: chunk.nbytes, _BLOCK_BYTES), first_block_id
    ):
        parts = pa.array(
            [list(_partition_block(block, pattern, num_buckets))],
            pa.map_(pa.int32(), pa.binary()),
        )
        yield pa.record_batch({"block": [block_id], "parts": parts})


def _partition_block(
    docs: list[pa.RecordBatch], pattern: str, num_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a block's distinct words by ascending hash bucket, then its documents as indices into that word order."""
    phrases, doc_offsets = zip(*(_split_phrases(chunk["text"]) for chunk in docs))
    phrases, phrase_indices = _dictionary_encode(phrases)
    words, phrase_words = _split(phrases, pattern)
    data, offsets = to_byte_buffer(words)
    bucket_ids = hash_spans(data, offsets[:-1], offsets[1:]) % num_buckets
    sort_order = np.argsort(bucket_ids, kind="stable")
    distinct_buckets, bucket_starts = np.unique(
        bucket_ids[sort_order], return_index=True
    )
    for bucket, bucket_word_indices in zip(
        distinct_buckets.tolist(), np.split(sort_order, bucket_starts[1:])
    ):
        yield bucket, _serialize_batches(
            [pa.record_batch({"word": words.take(bucket_word_indices)})]
        )

    phrase_words = to_list_array(
        np.argsort(sort_order).astype(np.int32)[phrase_words.values],
        np.asarray(phrase_words.offsets),
    )
    doc_batches = []
    for chunk, offsets, start in zip(
        docs, doc_offsets, lengths_to_offsets([offsets[-1] for offsets in doc_offsets])
    ):
        word_indices = phrase_words.take(
            phrase_indices[start : start + offsets[-1]].combine_chunks()
        )
        doc_word_indices = to_list_array(
            word_indices.values, np.asarray(word_indices.offsets)[offsets]
        )
        doc_batches.append(
            pa.record_batch({"row": chunk["row"], "places": doc_word_indices})
        )
    yield _DOCUMENTS_BUCKET, _serialize_batches(doc_batches)


def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    ids, counts = (
        answers[name].combine_chunks().flatten() for name in ("ids", "counts")
    )
    encoded_words = to_list_array(ids, lengths_to_offsets(np.asarray(counts)))
    output_batches = []
    for docs in _deserialize_table(block["documents"][0]).to_batches():
        tokens = encoded_words.take(docs["places"].values)
        doc_token_ids = to_list_array(
            tokens.values, np.asarray(tokens.offsets)[docs["places"].offsets]
        )
        output_batches.append(
            pa.record_batch({"row": docs["row"], "token_ids": doc_token_ids})
        )
    return pa.Table.from_batches(output_batches)


def _serialize_batches(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        for batch in batches:
            writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _split_phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, so the slow regex only has to run on distinct phrases."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _dictionary_encode(strings: Sequence[pa.Array]) -> tuple[pa.Array, pa.ChunkedArray]:
    """Return the distinct strings and each input string's index into them."""
    encoded = pa.chunked_array(strings, pa.string()).dictionary_encode().chunks
    # The temporary hash table is larger than the result, and Arrow's pool would otherwise retain that memory.
    pa.default_memory_pool().release_unused()
    dictionary = encoded[-1].dictionary if encoded else pa.array([], pa.string())
    return dictionary, pa.chunked_array(
        [chunk.indices for chunk in encoded], pa.int32()
    )


def _split(phrases: pa.Array, pattern: str) -> tuple[pa.Array, pa.Array]:
    """Pre-tokenize phrases, returning the distinct words and each phrase's word indices."""
    find_words = regex.compile(pattern).findall
    words = []
    counts = []
    for rows in chunks(phrases):
        matches = list(map(find_words, np.asarray(phrases[rows])))
        words.append(pa.array(list(chain.from_iterable(matches)), pa.string()))
        counts += map(len, matches)
    words, word_indices = _dictionary_encode(words)
    return words, to_list_array(
        word_indices.combine_chunks(), lengths_to_offsets(counts)
    )


def _initial_token_ids(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.Array:
    """Return each word's byte ids, or its final token ids if it is in the vocabulary or too long to fold."""
    words = words.cast(pa.binary())
    data, offsets = to_byte_buffer(words)
    byte_ids = to_list_array(
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[data], offsets
    )
    in_vocabulary = np.asarray(pc.is_in(words, pa.array(list(ranks))))
    pre_encoded_indices = np.flatnonzero(
        in_vocabulary | (np.diff(offsets) > _MAX_FOLD_LENGTH)
    )
    final_ids = [
        [ranks[word]] if word in ranks else merge_with_heap(word, ranks)
        for word in words.take(pre_encoded_indices).to_pylist()
    ]
    take_indices = np.arange(len(words))
    take_indices[pre_encoded_indices] = len(words) + np.arange(len(pre_encoded_indices))
    return pa.concat_arrays([byte_ids, pa.array(final_ids, byte_ids.type)]).take(
        take_indices
    )
