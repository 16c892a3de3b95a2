"""Language identification using word frequencies with character n-gram backoff.

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words get the mean score of
their known character 5-grams, backing off to 4-grams if there are none, and so on down to single letters. The predicted
language is the one with the highest total score over all words in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    log1p,
    pmod,
    row_number,
    xxhash64,
)

from stewardlake.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
)
from stewardlake.llm.runtime import (
    Columns,
    split_batches,
    map_batches,
    share,
    sanitize_text,
    with_computed_columns,
)
from stewardlake.llm.words import WORD_BLOCK_BYTES, tokenize_casefolded

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 1000
# Smoothing: the relative frequency assumed for a feature not observed in a language.
UNSEEN_FREQUENCY = 1e-8

_LETTER = regex.compile(r"\p{L}")
_WHOLE_WORD = 0
_SAMPLE_STEPS = 1 << 40


class DistinctWords:
    """Vocabulary of a batch of texts. `occurrences` holds each token's word index; `offsets` marks text boundaries."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = tokenize_casefolded(texts, r"[\p{L}\p{M}]")
        self.occurrences, self._hashes = pd.factorize(tokens.hashes().values)
        self.offsets = tokens.offsets
        token_indices = np.zeros(len(self._hashes), np.int64)
        token_indices[self.occurrences] = np.arange(len(self.occurrences))
        self._characters = tokens.characters
        self._starts = tokens.starts[token_indices]
        self._lengths = tokens.ends[token_indices] - self._starts

    def __len__(self) -> int:
        return len(self._hashes)

    def features(
        self, word_ids: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word or n-gram hashes for `word_ids`, and the index into `word_ids` for each hash."""
        if ngram_size == _WHOLE_WORD:
            return self._hashes[word_ids].view(np.int64), np.arange(len(word_ids))
        # Zero-pad to mark word boundaries, except for unigrams, where a marker alone carries no language signal.
        padding = int(ngram_size > 1)
        lengths = self._lengths[word_ids]
        starts = lengths_to_offsets(lengths + 2 * padding)
        padded = np.zeros(starts[-1], np.uint32)
        padded[concat_ranges(starts[:-1] + padding, lengths)] = self._characters[
            concat_ranges(self._starts[word_ids], lengths)
        ]
        counts = np.maximum(lengths + 2 * padding - ngram_size + 1, 0)
        return hash_ngrams(padded, ngram_size)[concat_ranges(starts[:-1], counts)].view(
            np.int64
        ), lengths_to_row_indices(counts)


class LanguageModel:
    """Sparse per-language log frequencies of hashed words and n-grams, relative to `UNSEEN_FREQUENCY`."""

    def __init__(
        self,
        languages: list[str],
        features: np.ndarray,
        language: np.ndarray,
        gain: np.ndarray,
    ) -> None:
        order = np.lexsort((language, features))
        self.languages = languages
        self._offsets = run_offsets(features[order])
        self._features = pd.Index(features[order[self._offsets[:-1]]])
        self._language = language[order]
        self._gain = gain[order]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability, normalized over the model's languages."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        probabilities = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            [bool(_LETTER.search(text)) for text in texts.to_pylist()]
        )
        if self.languages and len(rows_with_letters):
            words = DistinctWords(texts.take(rows_with_letters))
            text_scores = np.add.reduceat(
                self.score_words(words).take(words.occurrences, axis=0),
                words.offsets[:-1],
            )
            max_scores = text_scores.max(axis=1)
            predictions[rows_with_letters] = np.array(self.languages, object)[
                text_scores.argmax(axis=1)
            ]
            probabilities[rows_with_letters] = (max_scores > 0) / np.exp(
                text_scores - max_scores[:, None]
            ).sum(axis=1)
        return predictions, probabilities

    def score_words(self, words: DistinctWords) -> np.ndarray:
        """Return a word-by-language score matrix. Words with no known letters get all-zero rows."""
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for ngram_size in (_WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
            features, word_idx = words.features(unscored, ngram_size)
            feature_idx = self._features.get_indexer(features)
            feature_idx, word_idx = (
                feature_idx[feature_idx >= 0],
                word_idx[feature_idx >= 0],
            )
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            entry_counts = self._offsets[feature_idx + 1] - self._offsets[feature_idx]
            entry_idx = concat_ranges(self._offsets[feature_idx], entry_counts)
            word_idx = np.repeat(word_idx, entry_counts)
            flat_idx = (
                unscored[word_idx] * len(self.languages) + self._language[entry_idx]
            )
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                self._gain[entry_idx] / match_counts[word_idx],
            )
            unscored = unscored[match_counts == 0]
        return scores


def train_language_model(
    training_data: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    documents_per_language: int = 5000,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts, ignoring rows with a null label or text.

    Languages with more than `documents_per_language` rows are downsampled to about that many by text hash. The model
    keeps the most frequent features, up to `max_entries` entries of 16 bytes each, with an equal quota per language
    and n-gram size. Returns an empty model if there are no usable rows.
    """
    examples = training_data.where(col(label).isNotNull() & col(text).isNotNull())
    examples = examples.select(
        col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    label_counts = dict(
        examples.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages"
        )
    if not label_counts:
        return LanguageModel(
            [], np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
        )

    label_count = create_map(
        *(lit(value) for pair in label_counts.items() for value in pair)
    )[col("label")]
    normalized_hash = pmod(xxhash64("text"), lit(_SAMPLE_STEPS)) / _SAMPLE_STEPS
    sample = examples.where(normalized_hash * label_count < documents_per_language)
    feature_counts = map_batches(
        sample, "label string, size int, feature bigint, n bigint", _count_features
    )
    feature_counts = feature_counts.groupBy("label", "size", "feature").agg(
        F.sum("n").alias("n")
    )

    window = Window.partitionBy("label", "size")
    ranked = feature_counts.withColumns(
        {
            "gain": log1p(col("n") / F.sum("n").over(window) / UNSEEN_FREQUENCY).cast(
                "float"
            ),
            "rank": row_number().over(window.orderBy(desc("n"), "feature")),
        }
    )
    top_features = ranked.where(
        col("rank") <= max_entries // (len(label_counts) * (MAX_NGRAM_LENGTH + 1))
    )
    entries = top_features.select("label", "feature", "gain").toArrow()
    languages = sorted(entries["label"].unique().to_pylist())
    language_ids = pc.index_in(entries["label"], pa.array(languages, pa.string()))
    return LanguageModel(
        languages,
        entries["feature"].to_numpy(),
        language_ids.to_numpy(),
        entries["gain"].to_numpy(),
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`. Preserves duplicate rows and does not shuffle.

    Null texts and texts with no letters get 'und' with score 0, as do all texts if the model is empty. Ties are broken
    alphabetically. A text whose letters are all unknown to the model gets the first language with score 0.
    """
    shared_model = share(documents.sparkSession, model)
    # Each block holds a word-by-language score matrix, so use smaller blocks when there are many languages.
    block_bytes = 64 * WORD_BLOCK_BYTES // max(32, len(model.languages))
    schema = "lang_pred string, score double"
    return with_computed_columns(
        documents,
        sanitize_text(text),
        schema,
        lambda texts: shared_model.value.predict(texts),
        block_bytes,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in split_batches(batches, "text"):
        for label in block["label"].unique():
            words = DistinctWords(block["text"].filter(pc.equal(block["label"], label)))
            word_counts = np.bincount(words.occurrences)
            for ngram_size in range(MAX_NGRAM_LENGTH + 1):
                features, word_idx = words.features(np.arange(len(words)), ngram_size)
                feature_idx, unique_features = pd.factorize(features)
                counts = np.bincount(feature_idx, word_counts[word_idx]).astype(
                    np.int64
                )
                yield pa.repeat(label, len(unique_features)), np.full(
                    len(unique_features), ngram_size
                ), unique_features, counts
