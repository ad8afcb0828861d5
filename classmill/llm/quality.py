"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.buffers import (
    Texts,
    binary_array,
    changes,
    iter_chunks,
    hash_slices,
    offsets_to_parent_indices,
    reduce_segments,
    to_texts,
)
from classmill.llm.columns import unwrap, wrap
from classmill.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)

# The fraction of a text's bytes in each of these classes is used as a structural statistic.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+=@^_~",
    b"|<>[]{}/\\",
    b" \t",
    b"\r\n",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.int64,
)
_BINS_PER_STATISTIC = 16
_METADATA_SLOTS = 4096


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    ``max_examples`` caps the number of labelled rows collected to the driver for training; rows are sampled by a
    hash of their id. ``metadata`` lists SQL expressions, such as column names, to use as categorical features.
    ``word_scales`` lists candidate scale factors for word features: a large one picks up rare predictive words, but
    overfits when the label depends on structure. The best is selected on a 20% validation split.
    """

    metadata: Sequence[str] = ()
    max_examples: int = 16_384
    word_slots: int = 32_768
    rank: int = 4
    epochs: int = 4
    word_scales: Sequence[float] = (1.0, 6.0, 30.0)
    word_penalty: float = 10.0
    other_penalty: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class _FeatureEncoding:
    """The feature vector layout: hashed words, standardised statistics, their quantile bins, then metadata."""

    word_slots: int
    means: np.ndarray
    spreads: np.ndarray
    bin_edges: np.ndarray

    @property
    def n_slots(self) -> int:
        return (
            self.word_slots
            + len(self.means) * (1 + _BINS_PER_STATISTIC)
            + _METADATA_SLOTS
        )

    def rows(
        self, words: SparseRows, statistics: np.ndarray, metadata: np.ndarray
    ) -> SparseRows:
        stat_ids = np.broadcast_to(np.arange(len(self.means)), statistics.shape)
        bins = (
            len(self.means)
            + stat_ids * _BINS_PER_STATISTIC
            + (statistics > self.bin_edges[:, None]).sum(axis=0)
        )
        slots = [
            self.word_slots + stat_ids,
            self.word_slots + bins,
            self.n_slots - 1 - metadata % _METADATA_SLOTS,
        ]
        standardised = np.clip((statistics - self.means) / self.spreads, -4, 4) / 2
        values = [standardised, np.ones(bins.shape) / 2, np.ones(metadata.shape)]
        return words.extended(np.hstack(slots), np.hstack(values))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends on ``word_slots`` and ``rank``, not on the corpus."""

    settings: QualitySettings
    encoding: _FeatureEncoding
    machine: FactorisationMachine

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or overwrite the ``score`` column with the probability of label 1. Requires no shuffle.

        A score depends only on the row's full text and metadata, so duplicate rows get equal scores. Null text is
        treated as empty, and null metadata is a separate category. Empty input produces empty output.
        """
        encoding, machine = self.encoding, self.machine

        @F.arrow_udf("double")
        def quality_score(column: pa.Array, metadata: pa.Array) -> pa.Array:
            codes = _metadata_matrix(metadata)
            scores = np.empty(len(column))
            for rows, texts in iter_chunks(column):
                scores[rows] = machine.probabilities(
                    encoding.rows(
                        *extract_text_features(texts, encoding.word_slots), codes[rows]
                    )
                )
            return pa.array(scores)

        wrapped = wrap(
            documents,
            text=F.col(text_col).cast("string"),
            metadata=_metadata_codes(self.settings),
        )
        return unwrap(wrapped, score=quality_score("text", "metadata"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a binary classifier on at most ``settings.max_examples`` documents, joined to ``labels`` on ``key_col``.

    Labels with a null key or a value other than 0 or 1 are ignored, and multiple labels for a key are averaged. The
    result is independent of partitioning. If no document is labelled, the model scores every text 0.5.
    """
    labelled = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("double").alias("label")
    )
    candidates = documents.select(
        F.col(key_col).alias("key"),
        F.col(text_col).cast("string").alias("text"),
        _metadata_codes(settings).alias("metadata"),
    )
    sample = (
        labelled.where(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .join(candidates.select("key").distinct(), "key", "left_semi")
        .orderBy(F.xxhash64("key", F.lit(settings.seed)), "key")
        .limit(settings.max_examples)
    )
    examples = (
        candidates.join(F.broadcast(sample), "key")
        .groupBy("key", "label")
        .agg(F.max(F.struct("text", "metadata")).alias("document"))
        .select(
            "key",
            "label",
            "document.metadata",
            _text_features_column(F.col("document.text"), settings).alias("features"),
        )
        .select("key", "label", "metadata", "features.*")
        .toArrow()
        .sort_by("key")
    )
    return _fit(examples, settings) if len(examples) else _neutral_model(settings)


def extract_text_features(
    texts: Texts, word_slots: int
) -> tuple[SparseRows, np.ndarray]:
    """Return an L2-normalised hashed bag-of-words vector and a row of structural statistics for each text."""
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(part.offsets), 1) for part in (texts, words, lines)
    )
    hashes = hash_slices(texts.lowered().data, words)
    lengths = words.ends - words.starts
    word_counts = _slot_counts(hashes, words.offsets, word_slots)
    line_counts = _slot_counts(hash_slices(texts.data, lines), lines.offsets, 1 << 32)
    repeats_previous_word = ~changes(hashes) & ~changes(
        offsets_to_parent_indices(words.offsets)
    )
    histograms = np.bincount(
        offsets_to_parent_indices(texts.offsets) << 8 | texts.data,
        minlength=256 * len(n_bytes),
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.offsets, np.int64) / n_words

    statistics = [
        *np.sqrt((histograms.reshape(-1, 256) @ _BYTE_CLASS_MATRIX).T / n_bytes),
        np.log(n_words),
        np.log(n_words / n_lines),
        np.log1p(mean_over_words(lengths)),
        mean_over_words(lengths <= 3),
        mean_over_words(lengths >= 16),
        mean_over_words(repeats_previous_word),
        np.diff(word_counts.offsets) / n_words,
        (reduce_segments(np.maximum, word_counts.values, word_counts.offsets) - 1).clip(
            0
        )
        / n_words,
        (np.diff(lines.offsets) - np.diff(line_counts.offsets)) / n_lines,
        reduce_segments(
            np.add,
            np.isin(texts.data[lines.ends - 1], list(b'.!?"')),
            lines.offsets,
            np.int64,
        )
        / n_lines,
    ]
    term_freqs = word_counts.values / np.repeat(n_words, np.diff(word_counts.offsets))
    return word_counts._replace(
        values=np.sqrt(term_freqs, dtype=np.float32)
    ), np.column_stack(statistics)


def _slot_counts(hashes: np.ndarray, offsets: np.ndarray, n_slots: int) -> SparseRows:
    slots = (hashes % np.uint64(n_slots)).view(np.int64)
    keys, counts = np.unique(
        offsets_to_parent_indices(offsets) * n_slots + slots, return_counts=True
    )
    return SparseRows(
        keys % n_slots, counts, np.searchsorted(keys, np.arange(len(offsets)) * n_slots)
    )


def _text_features_column(text: Column, settings: QualitySettings) -> Column:
    @F.arrow_udf("slots binary, values binary, statistics binary")
    def featurise_texts(column: pa.Array) -> pa.Array:
        chunks = []
        for _, texts in iter_chunks(column):
            words, statistics = extract_text_features(texts, settings.word_slots)
            fields = [
                binary_array(words.slots.astype(np.int32), words.offsets),
                binary_array(words.values, words.offsets),
                binary_array(
                    statistics.ravel(),
                    np.arange(len(texts.offsets)) * statistics.shape[1],
                ),
            ]
            chunks.append(
                pa.StructArray.from_arrays(fields, ["slots", "values", "statistics"])
            )
        return pa.concat_arrays(chunks)

    return featurise_texts(text)


def _fit(examples: pa.Table, settings: QualitySettings) -> QualityModel:
    slots = to_texts(examples["slots"])
    values = to_texts(examples["values"])
    words = SparseRows(
        slots.data.view(np.int32), values.data.view(np.float32), slots.offsets // 4
    )
    statistics = (
        to_texts(examples["statistics"]).data.view(float).reshape(len(examples), -1)
    )
    encoding = _fit_encoding(statistics, settings)
    features = encoding.rows(
        words, statistics, _metadata_matrix(examples["metadata"].combine_chunks())
    )
    is_word = np.arange(encoding.n_slots) < settings.word_slots
    penalties = np.where(is_word, settings.word_penalty, settings.other_penalty)
    labels = examples["label"].to_numpy()
    all_indices = np.arange(len(examples))
    train_indices = all_indices[all_indices % 5 < 4]
    val_indices = all_indices[4::5]

    def fit(indices: np.ndarray, word_scale: float) -> FactorisationMachine:
        params = settings.rank, settings.epochs, settings.seed
        return fit_factorisation_machine(
            features,
            labels,
            indices,
            penalties,
            np.where(is_word, word_scale, 1),
            *params,
        )

    best_scale = min(
        settings.word_scales,
        key=lambda scale: fit(train_indices, scale).loss(features, labels, val_indices),
    )
    return QualityModel(settings, encoding, fit(all_indices, best_scale))


def _neutral_model(settings: QualitySettings) -> QualityModel:
    encoding = _fit_encoding(
        extract_text_features(to_texts(pa.array([""])), settings.word_slots)[1],
        settings,
    )
    weights = np.zeros((settings.rank + 1, encoding.n_slots), np.float32)
    return QualityModel(settings, encoding, FactorisationMachine(0.0, weights))


def _fit_encoding(
    statistics: np.ndarray, settings: QualitySettings
) -> _FeatureEncoding:
    edges = np.quantile(
        statistics, np.arange(1, _BINS_PER_STATISTIC) / _BINS_PER_STATISTIC, axis=0
    )
    return _FeatureEncoding(
        settings.word_slots,
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.01,
        edges,
    )


def _metadata_codes(settings: QualitySettings) -> Column:
    codes = [
        F.xxhash64(F.lit(field), F.expr(field).cast("string"))
        for field in settings.metadata
    ]
    return F.array(*codes).cast("array<long>")


def _metadata_matrix(codes: pa.Array) -> np.ndarray:
    flat = codes.flatten().to_numpy()
    return flat.reshape(len(codes), len(flat) // len(codes))
