"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line's features are its character and word statistics, plus those of the previous and next
lines. A document's score is the length-weighted mean probability that its lines are good. Text is
the only input. A null or empty text is scored as one empty line.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    list_sums,
    list_parent_indices,
    list_positions,
    run_start_mask,
    iter_text_slices,
)
from tillroll.llm.chain_crf import ChainCrf, fit_chain_crf
from tillroll.llm.text import WHITE_SPACE, split_lines, split_words
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import materialize

# Minimum score for a document to be classified as good.
MIN_SCORE = 0.3

# Byte classes whose per-line ratios are used as features. All other bytes form a symbol class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITE_SPACE.encode(),
    b".,;:'\"()-",
    b"!?",
    b"|/\\<>",
)

# The byte class ratios plus five word features, the last of which is the log-scaled word count.
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 1 + 5


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF, small enough to be serialized with every task."""

    crf: ChainCrf

    def line_probabilities(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's probability of being good, line lengths and per-text line offsets."""
        features, lengths, offsets = _extract_line_features(texts)
        return (
            self.crf.marginals(_add_context_features(features, offsets), offsets),
            lengths,
            offsets,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's quality score, from 0 to 1."""
        good_probs, lengths, offsets = self.line_probabilities(texts)
        return list_sums(good_probs * lengths, offsets) / list_sums(lengths, offsets)

    def score(self, text: Column) -> Column:
        """Return a column of quality scores, from 0 to 1, for a text column."""

        @F.arrow_udf("double")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    pa.array(self.scores(texts[rows]))
                    for rows in iter_text_slices(texts)
                )

        return score_texts(text.cast("string"))

    def label_lines(self, text: Column) -> Column:
        """Return an array column with the probability that each line of ``text`` is good."""

        @F.arrow_udf("array<double>")
        def score_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in iter_text_slices(texts):
                    good_probs, _, offsets = self.line_probabilities(texts[rows])
                    yield pa.ListArray.from_arrays(offsets, good_probs)

        return score_lines(text.cast("string"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 200_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Train the CRF on documents labeled 1 (good) or 0 (bad) in ``labels(doc_id, quality)``.

    Every line inherits its document's label. Documents are concatenated in pairs so the CRF also
    sees transitions between labels. Training uses a deterministic sample of whole documents, capped
    at ``max_documents`` documents and ``max_lines`` total lines. Documents longer than a tenth of
    ``max_lines`` are excluded so they cannot dominate the sample. Other labels and null ids are
    ignored, and rows are deduplicated. With no training examples, every text scores 0.5.
    """

    @F.arrow_udf("binary")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts):
                features, _, offsets = _extract_line_features(texts[rows])
                yield to_binary_array(features.ravel(), offsets * _NUM_LINE_FEATURES)

    bytes_per_line = _NUM_LINE_FEATURES * np.dtype(np.float32).itemsize
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "quality"]
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(*sort_keys).limit(max_documents)
    )
    fits_cap = F.length("lines") <= max_lines // 10 * bytes_per_line
    cum_bytes = F.sum(F.when(fits_cap, F.length("lines"))).over(
        Window.orderBy(*sort_keys, "lines")
    )
    examples = (
        join_lookup(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
        .select(
            "doc_id", "quality", featurize(F.col("text").cast("string")).alias("lines")
        )
        .distinct()
        .orderBy(*sort_keys, "lines")
        .limit(max_documents)
        .withColumn("bytes_so_far", cum_bytes)
        .filter(fits_cap & (F.col("bytes_so_far") <= max_lines * bytes_per_line))
        .toArrow()
    )
    data, byte_offsets = to_byte_buffers(examples["lines"])
    features = data.view(np.float32).reshape(-1, _NUM_LINE_FEATURES)
    offsets = byte_offsets // bytes_per_line
    targets = np.repeat(
        examples["quality"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    seq_offsets = np.append(offsets[:-1:2], offsets[-1])
    crf = fit_chain_crf(
        _add_context_features(features, seq_offsets), targets, seq_offsets, penalty
    )
    return QualityModel(crf)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= min_score)


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, line lengths (at least 1) and per-text line offsets."""
    data, text_offsets = to_byte_buffers(texts)
    line_offsets, offsets = split_lines(data, text_offsets)
    lengths = np.maximum(np.diff(line_offsets), 1)

    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    bins = list_parent_indices(line_offsets) * num_classes + byte_to_class[data]
    class_counts = np.bincount(bins, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )

    words = split_words(data, line_offsets)
    word_counts = np.diff(words.offsets)
    line_word_keys = (
        list_parent_indices(words.offsets).view(np.uint64) << 32 | words.hashes >> 32
    )

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return list_sums(values, words.offsets) / np.maximum(word_counts, 1)

    features = np.column_stack(
        [
            class_counts / lengths[:, None],
            mean_per_line(~run_start_mask(line_word_keys)),
            mean_per_line(~run_start_mask(np.sort(line_word_keys))),
            mean_per_line(words.lengths <= 3),
            np.log1p(mean_per_line(words.lengths)) / 2,
            np.log1p(word_counts) / 4,
        ]
    )
    return features.astype(np.float32), lengths, offsets


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term, word count interactions and the previous and next lines' features.

    At either end of a sequence, a line's own features replace those of the missing neighbor.
    """
    indices = np.arange(len(features))
    has_prev = list_positions(offsets) > 0
    previous = features[indices - has_prev]
    following = features[indices + np.roll(has_prev, -1)]
    scaled = features * features[:, -1:]
    return np.column_stack(
        [np.ones(len(indices)), features, scaled[:, :-1], previous, following]
    )
