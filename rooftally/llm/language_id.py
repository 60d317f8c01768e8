"""Language identification using subword unigram models, marginalized over all segmentations.

Each language assigns a probability to every subword piece in a fixed, public vocabulary. A text's
likelihood is the sum over all of its segmentations, computed exactly by the forward algorithm.
The probabilities are fitted by expectation maximisation (EM) over the same sums; the vocabulary is
never trained. Texts are tokenized into lowercased runs of letters, each prefixed with a space.
Pieces never cross word boundaries, so each distinct word in a batch is scored only once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when, xxhash64

from rooftally.llm.arrays import (
    SLICE_BYTES,
    split_batches,
    to_struct_array,
    make_text_udf,
    slice_by_bytes,
)
from rooftally.llm.documents import sanitized_text, with_struct_fields
from rooftally.llm.lattice import Lattice, Vocabulary, read_vocabulary
from rooftally.llm.training import sample_per_class
from rooftally.llm.words import LETTER, tokenize_words
from rooftally.runtime import materialize
from rooftally.sources.filesystem import Folder

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pseudocount added to every piece in every language, so that no text has zero probability.
SMOOTHING = 0.01

# Approximate bytes of words per lattice, and the number of languages scored at a time.
LATTICE_BYTES = 2**18
LANGUAGE_BATCH_SIZE = 8

_TABLE, _NOTE = "languages", "vocabulary.json"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has shape (pieces, languages); ``log_priors`` has one entry per language.
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_path: str | None = None,
        max_rows_per_language: int = 5_000,
        iterations: int = 3,
    ) -> LanguageModel:
        """Fit on ``text`` and ``lang``, using at most ``max_rows_per_language`` rows per language.

        Rows with a null language or no letters contribute no piece counts. The vocabulary is a
        tiktoken rank file and defaults to the multilingual one in ``TOKENIZER_DIR``.
        """
        path = vocabulary_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
        )
        vocabulary = read_vocabulary(path)
        labelled = docs.select(
            "doc_id", "text", col("lang").cast("string").alias("label")
        )
        sample_hash = xxhash64("doc_id", "text")
        sample, class_counts = sample_per_class(
            labelled, sample_hash, max_rows_per_language
        )
        counts = np.zeros((vocabulary.size, len(class_counts)))
        if class_counts:
            language_index = array_position(lit(list(class_counts)), col("label")) - 1
            word_counts = materialize(
                sample.select(
                    sanitized_text().alias("text"), language_index.alias("language")
                )
                .mapInArrow(_count_words, "language long, word binary, count long")
                .groupBy("language", "word")
                .agg(F.sum("count").alias("count"))
            )
            for _ in range(iterations):
                counts = _compute_expected_counts(
                    word_counts, vocabulary, _to_log_probabilities(counts)
                )
        has_counts = counts.any(0)
        row_counts = np.array(list(class_counts.values()), float)[has_counts]
        languages = tuple(compress(class_counts, has_counts))
        return cls(
            vocabulary,
            languages,
            np.log(row_counts / row_counts.sum()),
            _to_log_probabilities(counts[:, has_counts]),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        Reads only the text and requires no shuffle. Ties go to the first language in sorted order.
        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no trained languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return with_struct_fields(docs, undetermined)
        shared = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.vocabulary), self.log_probabilities)
        )
        predict_udf = make_text_udf(
            partial(_predict, shared, self.languages, self.log_priors),
            "lang_pred string, score double",
            4 * SLICE_BYTES,
        )
        has_letter = col("text").rlike(r"\p{L}")
        return with_struct_fields(
            docs,
            when(has_letter, predict_udf(sanitized_text())).otherwise(undetermined),
        )

    def save(self, folder: Folder) -> None:
        """Save the model and its vocabulary to a new folder."""
        rows = zip(
            self.languages, self.log_priors.tolist(), self.log_probabilities.T.tolist()
        )
        schema = "lang string, log_prior double, log_probabilities array<float>"
        folder.spark.createDataFrame(list(rows), schema).write.parquet(
            (folder / _TABLE).path
        )
        steps, piece_at_node, size = self.vocabulary
        folder.write_note(
            _NOTE, json.dumps([steps.tolist(), piece_at_node.tolist(), size])
        )

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        steps, piece_at_node, size = json.loads(folder.read_note(_NOTE))
        vocabulary = Vocabulary(
            pd.Index(steps), np.array(piece_at_node, np.int32), size
        )
        table = (
            folder.spark.read.parquet((folder / _TABLE).path).toArrow().sort_by("lang")
        )
        flat_log_probabilities = (
            table["log_probabilities"].combine_chunks().flatten().to_numpy()
        )
        languages = tuple(table["lang"].to_pylist())
        log_priors = table["log_prior"].to_numpy()
        return cls(
            vocabulary,
            languages,
            log_priors,
            flat_log_probabilities.reshape(-1, size).T,
        )


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + SMOOTHING
    return np.log(smoothed / smoothed.sum(0)).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=4 * SLICE_BYTES):
        words = tokenize_words(batch["text"], LETTER)
        codes, unique_words = words.encode()
        languages = batch["language"].to_numpy()[words.rows()]
        pair_keys, counts = np.unique(
            languages * len(unique_words) + codes, return_counts=True
        )
        language, code = np.divmod(pair_keys, len(unique_words))
        yield pa.record_batch(
            {"language": language, "word": unique_words.take(code), "count": counts}
        )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language under ``log_probabilities`` (the E-step)."""
    shared = word_counts.sparkSession.sparkContext.broadcast(
        (tuple(vocabulary), log_probabilities)
    )
    sparse_counts = (
        word_counts.mapInArrow(
            partial(_count_expected_pieces, shared), "cell long, count double"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    shared.destroy()
    counts = np.zeros(log_probabilities.size)
    counts[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    return counts.reshape(log_probabilities.shape)


def _count_expected_pieces(
    shared, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(*shared.value[0])
    log_probabilities = shared.value[1]
    counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            language_rows = batch.filter(languages == language)
            for sub_batch in split_batches([language_rows], "word", LATTICE_BYTES):
                lattice = Lattice(vocabulary, sub_batch["word"])
                expected_counts = lattice.expected_uses(
                    log_probabilities[:, language], sub_batch["count"].to_numpy()
                )
                counts[:, language] += expected_counts
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts.ravel()[flat_indices]})


def _predict(
    shared, languages: tuple[str, ...], log_priors: np.ndarray, texts: pa.Array
) -> pa.Array:
    vocabulary = Vocabulary(*shared.value[0])
    log_probabilities = shared.value[1]
    words = tokenize_words(texts, LETTER)
    (codes, unique_words), row_indices = words.encode(), words.rows()
    log_joint = np.tile(log_priors, (len(texts), 1))
    for start in range(0, len(languages), LANGUAGE_BATCH_SIZE):
        batch_log_probabilities = np.ascontiguousarray(
            log_probabilities[:, start : start + LANGUAGE_BATCH_SIZE]
        )
        word_slices = slice_by_bytes(unique_words, LATTICE_BYTES)
        lattices = (
            Lattice(vocabulary, unique_words[word_slice]) for word_slice in word_slices
        )
        log_likelihoods = np.concatenate(
            [lattice.log_likelihoods(batch_log_probabilities) for lattice in lattices]
        )
        for language, word_scores in enumerate(log_likelihoods.T, start):
            log_joint[:, language] += np.bincount(
                row_indices, word_scores[codes], len(texts)
            )
    score = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
    return to_struct_array(
        lang_pred=pa.array(languages).take(log_joint.argmax(1)), score=score
    )
