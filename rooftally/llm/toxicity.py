"""Toxicity detection using maximal-scoring segments.

Each word is scored by its log-odds of occurring in toxic versus clean text (see ``lexicon``). One
linear scan finds all maximal segments (Ruzzo and Tompa, 1999), so a short toxic passage is not
diluted by a long clean text. In clean text, segment scores follow an extreme-value distribution
(Karlin and Altschul, 1990), which gives each segment an E-value for the text's length. Surprise
(negative log E-value) is summed over significant passages and calibrated to a probability.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    exp,
    explode,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    xxhash64,
    zip_with,
)

from rooftally.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    to_struct_array,
    make_text_udf,
)
from rooftally.llm.documents import sanitized_text, with_struct_fields
from rooftally.llm.lexicon import (
    ENTRIES_SCHEMA,
    FOLDS,
    Lexicon,
    learn_lexicons,
    score_words,
)
from rooftally.llm.training import sample_per_class
from rooftally.llm.words import tokenize_words
from rooftally.runtime import materialize, materialize_with_metric
from rooftally.sources.filesystem import Folder

_METADATA_FILE = "toxicity_model.json"
_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    The expected number of segments per word scoring at least ``s`` is
    ``exp(log_rate - decay * s)``.
    """

    decay: float = 1.0
    log_rate: float = 0.0

    def passages(self, scan_result: Column) -> Column:
        """Return the significant segments: those with an E-value below 1 for this text length."""

        def with_surprise(segment: Column, word_count: Column) -> Column:
            log_e_value = (
                self.log_rate + log(word_count) - self.decay * segment["log_odds"]
            )
            return segment.withField("surprise", -log_e_value)

        word_counts = array_repeat(
            scan_result["n_words"], size(scan_result["segments"])
        )
        scored_segments = zip_with(scan_result["segments"], word_counts, with_surprise)
        return F.filter(scored_segments, lambda segment: segment["surprise"] > 0)

    def evidence(self, scan_result: Column) -> Column:
        """Return ``log1p`` of the total surprise of the significant passages."""
        surprises = self.passages(scan_result)["surprise"]
        return log1p(aggregate(surprises, lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, a null distribution and logistic calibration."""

    lexicon: Lexicon = Lexicon()
    law: NullDistribution = NullDistribution()
    intercept: float = -math.inf
    slope: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows_per_class: int = 25_000
    ) -> ToxicityModel:
        """Fit on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        At most ``max_rows_per_class`` labelled ids per class are used. The null distribution and
        calibration are fitted on out-of-fold scores. Null ids, null labels and labels without a
        matching document are ignored. Conflicting labels resolve to toxic, and identical texts are
        deduplicated. If either class has no examples, every text scores 0.
        """
        doc_labels = (
            labels.filter(col("toxic").cast("int").isin(0, 1))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int")).alias("label"))
        )
        sampled_labels, class_counts = sample_per_class(
            doc_labels, xxhash64("doc_id"), max_rows_per_class
        )
        if len(class_counts) < 2:
            return cls()
        examples = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy(sanitized_text().alias("text"))
            .agg(F.max("label").alias("label"))
            .withColumn("fold", pmod(F.hash("text"), lit(FOLDS)))
        )
        *fold_lexicons, lexicon = learn_lexicons(examples)
        scan_result = _score_segments(
            docs.sparkSession, fold_lexicons, col("text"), col("fold")
        )
        scanned, clean_word_count = materialize_with_metric(
            examples.select("label", scan_result.alias("found")),
            F.sum((1 - col("label")) * col("found.n_words")),
        )
        null_distribution = _fit_null_distribution(
            scanned.filter("label = 0"), clean_word_count or 0
        )
        evidence = F.round(null_distribution.evidence(col("found")), 2)
        histogram = scanned.groupBy("label", evidence).count().collect()
        return cls(
            lexicon,
            null_distribution,
            *_fit_platt_scaling(np.array(sorted(histogram)), class_counts),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and ``passages``.

        Results depend only on the text, so identical texts get identical results. Each passage has
        ``start`` and ``end`` word offsets, ``log_odds`` and ``surprise``: the negative log of the
        number of segments expected to score at least as high by chance. Null and empty texts have
        no passages and get the lowest score. No shuffle is required.
        """
        return with_struct_fields(docs, self._rating(docs.sparkSession))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving the columns unchanged."""
        return docs.filter(self._rating(docs.sparkSession)["predicted"] == 0)

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder, as JSON so that the lexicon can be reviewed."""
        metadata = {
            "law": asdict(self.law),
            "curve": [self.intercept, self.slope],
            "drift": self.lexicon.drift,
            "entries": self.lexicon.entries.to_pylist(),
        }
        folder.write_note(_METADATA_FILE, json.dumps(metadata, ensure_ascii=False))

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        metadata = json.loads(folder.read_note(_METADATA_FILE))
        lexicon = Lexicon(
            pa.Table.from_pylist(metadata["entries"], ENTRIES_SCHEMA), metadata["drift"]
        )
        return cls(lexicon, NullDistribution(**metadata["law"]), *metadata["curve"])

    def _rating(self, spark: SparkSession) -> Column:
        """Build a struct of ``score``, ``predicted`` and ``passages`` from the ``text`` column."""
        scan_result = _score_segments(spark, [self.lexicon], sanitized_text(), lit(0))
        score = 1 / (
            1 + exp(-self.intercept - self.slope * self.law.evidence(scan_result))
        )
        return struct(
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            self.law.passages(scan_result).alias("passages"),
        )


def find_maximal_segments(
    positive_elements: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments of a sequence as ``(start, end, score)``, in linear time.

    ``positive_elements`` holds each positive element's position and the prefix sums before and
    after it. Each candidate segment points to the last one that starts at a lower prefix sum.
    """
    candidates: list[tuple[int, int, float, float, int]] = []
    for position, low, high in positive_elements:
        start, prev_index = position, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index][2] >= low:
                prev_index = candidates[prev_index][4]
            if prev_index < 0 or candidates[prev_index][3] >= high:
                break
            start, _, low, _, back_pointer = candidates[prev_index]
            del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((start, position + 1, low, high, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


def _score_segments(
    spark: SparkSession, lexicons: list[Lexicon], text: Column, lexicon_index: Column
) -> Column:
    broadcast_lexicons = spark.sparkContext.broadcast(
        [tuple(lexicon) for lexicon in lexicons]
    )
    return make_text_udf(partial(_scan, broadcast_lexicons), _SEGMENTS_SCHEMA)(
        text, lexicon_index
    )


def _scan(lexicons, texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
    words = tokenize_words(texts)
    codes, vocabulary = words.encode()
    row_indices = words.rows()
    word_counts = np.diff(words.bounds)
    score_tables = np.stack(
        [score_words(Lexicon(*fields), vocabulary) for fields in lexicons.value]
    )
    scores = score_tables[lexicon_indices.to_numpy()[row_indices], codes]
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])

    positive = np.flatnonzero(scores > 0)
    positions = positive - words.bounds[row_indices[positive]]
    positive_elements = list(
        zip(
            positions.tolist(),
            prefix_sums[positive].tolist(),
            prefix_sums[positive + 1].tolist(),
        )
    )
    offsets = np.searchsorted(positive, words.bounds).tolist()
    segments_by_row = [
        find_maximal_segments(positive_elements[lo:hi])
        for lo, hi in zip(offsets, offsets[1:])
    ]
    start, end, log_odds = (
        np.array([s for row_segments in segments_by_row for s in row_segments])
        .reshape(-1, 3)
        .T
    )
    segments = to_struct_array(
        start=start.astype(np.int64), end=end.astype(np.int64), log_odds=log_odds
    )
    return to_struct_array(
        n_words=word_counts,
        segments=to_list_array(
            segments, sizes_to_bounds(list(map(len, segments_by_row)))
        ),
    )


def _fit_null_distribution(clean_docs: DataFrame, word_count: int) -> NullDistribution:
    """Fit an exponential tail to the upper half of the segment scores in clean text.

    A pseudo-count of one segment shrinks the decay towards 1, its value for true log-odds.
    """
    scores = clean_docs.select(explode("found.segments.log_odds").alias("score"))
    histogram = scores.groupBy(F.round(log1p("score"), 3)).count().collect()
    if not histogram:
        return NullDistribution(1.0, -math.log(word_count + 1))
    bins, counts = np.array(sorted(histogram)).T
    median_index = np.searchsorted(np.cumsum(counts), counts.sum() / 2)
    tail = np.expm1(bins[median_index:])
    counts = counts[median_index:]
    decay = (counts.sum() + 1) / (counts @ (tail - tail[0]) + 1)
    return NullDistribution(
        float(decay), float(math.log(counts.sum() / word_count) + decay * tail[0])
    )


def _fit_platt_scaling(
    histogram: np.ndarray, class_counts: dict[int, int]
) -> tuple[float, float]:
    """Fit Platt scaling on ``(label, evidence, count)`` rows and return the intercept and slope.

    The slope is non-negative. The intercept is corrected for classes sampled at different rates.
    """
    label, evidence, count = histogram.T
    n_toxic = count[label == 1].sum()
    n_clean = count[label == 0].sum()
    if not n_toxic or not n_clean:
        return -math.inf, 0.0
    target = np.where(label == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.stack([np.ones(len(count)), evidence], axis=1)
    # Use a fixed bound on the Hessian (Böhning and Lindsay, 1988) so updates cannot overshoot.
    step = 4 * np.linalg.pinv(design.T @ (design * count[:, None]))
    coefs = np.zeros(2)
    for _ in range(5000):
        coefs += (
            step @ design.T @ (count * (target - (1 + np.tanh(design @ coefs / 2)) / 2))
        )
    if coefs[1] <= 0:
        coefs = math.log(n_toxic / n_clean), 0.0
    return float(coefs[0]) + math.log(
        class_counts[1] / class_counts[0] * n_clean / n_toxic
    ), float(coefs[1])
