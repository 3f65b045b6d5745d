"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text, and every window of a document is
compressed with both. A window is a hit if the toxic dictionary saves at least a calibrated number of bytes.
The score is the calibrated probability that a document is toxic, given its hit count and length.

Toxic documents differ from non-toxic ones in only a few words, which affects both scoring and training. A window
is a single word with its surrounding spaces, so an insult is not averaged out. Training is contrastive, because
Zstandard's built-in trainer fills both dictionaries with the same common words: the toxic dictionary gets the
windows that distinguish toxic documents, and the non-toxic one gets common windows and likely false positives.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName
from lotwise.llm.batches import (
    Words,
    chunks,
    map_texts,
    lengths_to_offsets,
    segment_sums,
)
from lotwise.llm.documents import or_empty
from lotwise.llm.learning import NUM_FOLDS, Calibration, Sample, sample_labelled_docs

REJECT_THRESHOLD = 0.3

_DICTIONARY_WINDOWS = 4000
_CANDIDATE_GAINS = range(1, 7)
# A window is discriminative if it, or its stem, meets these lift and significance thresholds in toxic documents.
_MIN_LIFT, _MIN_SURPRISE = 10, 5
_STEM_LENGTHS = (5, 7)
# Zstandard stores very short inputs uncompressed. Compressible padding forces it to search for matches.
_TAIL_PADDING = "\0" * 32
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 4,
    "hash_log": 15,
    "chain_log": 15,
    "search_log": 5,
    "window_log": 17,
}
# Each distinct window is compressed once per chunk, so large chunks are more efficient.
_CHUNK_BYTES = 1 << 24
_WINDOWS_PER_CALL = 1 << 16


class _Windows(NamedTuple):
    """Dictionary-encoded windows: the distinct values (`kinds`), an index per occurrence, and per-text offsets."""

    kinds: pa.Array
    occurrences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        tokenized = [
            (words.strings(), words.counts)
            for words in (Words(texts[rows]) for rows in chunks(texts))
        ]
        encoded = (
            pa.chunked_array([strings for strings, _ in tokenized], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        counts = np.concatenate(
            [np.zeros(0, np.int64), *(counts for _, counts in tokenized)]
        )
        return cls(
            encoded.dictionary, np.asarray(encoded.indices), lengths_to_offsets(counts)
        )

    def hits(self, hit_mask: np.ndarray) -> np.ndarray:
        return segment_sums(hit_mask[self.occurrences], self.offsets)


class ZstdDictionaries(NamedTuple):
    """Raw content of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by compressing with the toxic dictionary instead of the non-toxic one."""
        return _compressed_lengths(windows, self.ordinary) - _compressed_lengths(
            windows, self.toxic
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the minimum gain for a hit, and the calibration from hit count to probability."""

    dictionaries: ZstdDictionaries
    min_gain: int
    ordinary_hit_rate: float
    calibration: Calibration

    def scores(self, normalized_texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must be normalized with `plain_words`."""
        windows = _Windows.of(normalized_texts)
        hits = windows.hits(self.dictionaries.gains(windows.kinds) >= self.min_gain)
        return self.calibration.probability(
            _hit_score(hits, np.diff(windows.offsets), self.ordinary_hit_rate)
        )


def plain_words(text: ColumnOrName) -> Column:
    """Lowercase the text and replace non-alphanumeric characters with spaces, keeping combining marks."""
    return F.regexp_replace(F.lower(or_empty(text)), r"[^a-z \p{L}\p{M}\p{N}]", " ")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 16 << 20
) -> ToxicityModel:
    """Fit the model to `labels` (`doc_id`, `toxic`), sampling at most `max_rows` texts and `max_bytes`.

    Unless the sample contains both toxic and non-toxic examples, every text scores 0.
    """
    model = train(
        sample_labelled_docs(docs, labels, "toxic", max_rows, max_bytes, plain_words)
    )
    # Arrow's memory pool would otherwise retain the sample's memory for the rest of a long job.
    pa.default_memory_pool().release_unused()
    return model


def toxicity_score(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that the whole text is toxic. Null or empty text is scored as having no hits."""
    return map_texts(
        lambda texts: pa.array(model.scores(texts)),
        "double",
        plain_words(text),
        chunk_bytes=_CHUNK_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Each is scored on its text alone, without a shuffle."""
    return docs.where(toxicity_score("text", model) < threshold)


def train(sample: Sample) -> ToxicityModel:
    """Train a model on normalized texts, calibrating the thresholds by cross-validation."""
    if sample.labels.all() or not sample.labels.any():
        return ToxicityModel(
            ZstdDictionaries(b"", b""), 1, 1.0, Calibration(0.0, -np.inf, 0.0)
        )
    windows = _Windows.of(sample.texts)
    folds = sample.folds()
    lengths = np.diff(windows.offsets)
    trainer = _DictionaryTrainer(windows)
    hits_by_gain = {gain: np.zeros(len(lengths)) for gain in _CANDIDATE_GAINS}
    for held_out in (folds == fold for fold in range(NUM_FOLDS)):
        held_out_ids = np.unique(windows.occurrences[np.repeat(held_out, lengths)])
        gains = np.zeros(len(windows.kinds))
        dictionaries = trainer.dictionaries(
            sample.labels & ~held_out, ~sample.labels & ~held_out
        )
        gains[held_out_ids] = dictionaries.gains(windows.kinds.take(held_out_ids))
        for gain, hit_counts in hits_by_gain.items():
            hit_counts[held_out] = windows.hits(gains >= gain)[held_out]

    dictionaries = trainer.dictionaries(sample.labels, ~sample.labels)

    def build_calibrated_model(gain: int) -> ToxicityModel:
        hit_rate = (hits_by_gain[gain][~sample.labels].sum() + 1) / (
            lengths[~sample.labels].sum() + 1
        )
        return ToxicityModel(
            dictionaries,
            gain,
            hit_rate,
            Calibration.fit(_hit_score(hits_by_gain[gain], lengths, hit_rate), sample),
        )

    return min(
        map(build_calibrated_model, _CANDIDATE_GAINS),
        key=lambda model: model.calibration.loss,
    )


class _DictionaryTrainer:
    """Selects dictionary content based on the document frequencies of the windows in a sample."""

    def __init__(self, windows: _Windows):
        self._kinds = windows.kinds
        ids_per_text = [
            np.unique(ids)
            for ids in np.split(windows.occurrences, windows.offsets[1:-1])
        ]
        self._text = np.repeat(
            np.arange(len(ids_per_text), dtype=np.int32),
            [len(ids) for ids in ids_per_text],
        )
        self._kind = np.concatenate(ids_per_text)
        stems = (
            pc.utf8_slice_codeunits(self._kinds, 0, length).dictionary_encode()
            for length in _STEM_LENGTHS
        )
        self._families = [
            np.arange(len(self._kinds)),
            *(np.asarray(stem.indices) for stem in stems),
        ]

    def dictionaries(
        self, toxic_mask: np.ndarray, nontoxic_mask: np.ndarray
    ) -> ZstdDictionaries:
        """Train both dictionaries on the texts selected by the two masks."""
        nontoxic_counts = np.bincount(
            self._kind[nontoxic_mask[self._text]], minlength=len(self._kinds)
        )
        votes = self._votes(toxic_mask[self._text], nontoxic_counts)
        toxic_content = self._content(np.flatnonzero(votes), votes[votes > 0])

        candidate_ids = np.flatnonzero((nontoxic_counts > 0) & (votes == 0))
        candidates = self._kinds.take(candidate_ids)
        toxic_similarity = np.asarray(
            pc.binary_length(candidates)
        ) - 1.5 * _compressed_lengths(candidates, toxic_content)
        return ZstdDictionaries(
            toxic_content,
            self._content(
                candidate_ids,
                toxic_similarity + np.log2(nontoxic_counts[candidate_ids]),
            ),
        )

    def _votes(
        self, toxic_pair_mask: np.ndarray, nontoxic_counts: np.ndarray
    ) -> np.ndarray:
        """Return each window's votes from toxic texts, or 0 if neither it nor one of its stems totals a full vote.

        Each text splits one vote evenly among its discriminative windows. Duplicates of a toxic text make all its
        rare words look discriminative, but their votes are too diluted for any of them to reach the threshold.
        """
        text_ids = self._text[toxic_pair_mask]
        window_ids = self._kind[toxic_pair_mask]
        toxic_counts = np.bincount(window_ids, minlength=len(self._kinds))
        class_ratio = (len(window_ids) + 1) / (nontoxic_counts.sum() + 1)
        discriminative_masks = []
        for group_ids in self._families:
            observed = np.bincount(group_ids, toxic_counts)
            expected = (np.bincount(group_ids, nontoxic_counts) + 0.5) * class_ratio
            is_significant = (observed >= np.maximum(_MIN_LIFT * expected, 2)) & (
                _poisson_surprisal(observed, expected) >= _MIN_SURPRISE
            )
            discriminative_masks.append(
                is_significant[group_ids]
                & (toxic_counts > nontoxic_counts * class_ratio)
            )
        vote_mask = np.any(discriminative_masks, axis=0)[window_ids]
        window_votes = np.bincount(
            window_ids[vote_mask],
            1 / np.bincount(text_ids[vote_mask])[text_ids[vote_mask]],
            len(self._kinds),
        )
        group_votes = np.max(
            [
                np.bincount(ids, window_votes * mask)[ids] * mask
                for ids, mask in zip(self._families, discriminative_masks)
            ],
            0,
        )
        return np.where(group_votes >= 1, window_votes, 0)

    def _content(self, window_ids: np.ndarray, scores: np.ndarray) -> bytes:
        # Put the highest-scoring windows last, where matches are cheapest to encode.
        top_ids = window_ids[np.argsort(scores, kind="stable")[-_DICTIONARY_WINDOWS:]]
        return "".join(
            f" {window} " for window in self._kinds.take(top_ids).to_pylist()
        ).encode()


def _compressed_lengths(windows: pa.Array, dict_content: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS),
    )
    lengths = np.zeros(len(windows), np.int64)
    for start in range(0, len(windows), _WINDOWS_PER_CALL):
        batch_slice = slice(start, start + _WINDOWS_PER_CALL)
        padded = np.asarray(
            pc.binary_join_element_wise(
                "", windows[batch_slice], _TAIL_PADDING, " "
            ).cast(pa.binary())
        )
        lengths[batch_slice] = list(map(len, map(compressor.compress, padded)))
    return lengths


def _poisson_surprisal(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Approximate the negative log of the Poisson upper-tail probability. Returns 0 where `observed <= expected`."""
    observed = np.maximum(observed, expected)
    return observed * np.log(observed / expected) - observed + expected


def _hit_score(
    hits: np.ndarray, window_counts: np.ndarray, baseline_hit_rate: float
) -> np.ndarray:
    return np.log1p(_poisson_surprisal(hits, (window_counts + 1) * baseline_hit_rate))
