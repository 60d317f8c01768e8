"""Estimate toxic-versus-clean log-odds for words using hierarchical Dirichlet priors.

A word backs off to the estimate for its longest stem as its prior, each stem to the next shorter
one, and the shortest stem to the corpus. This catches rare or unseen forms of a known insult.
An estimate overrides its prior only when the counts differ significantly. All other words share
one slightly negative score, which keeps the lexicon small enough to review by hand.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, pmod, substring, xxhash64

from rooftally.llm.arrays import SLICE_BYTES, split_batches, is_run_start
from rooftally.llm.words import tokenize_words
from rooftally.runtime import materialize_with_metric

FOLDS = 4
STEM_LETTERS = (4, 5, 6, 7, 8)
WHOLE_WORD = 0

# Weight of the prior, as a pseudocount.
PRIOR_STRENGTH = 2.0

# Thresholds an entry must meet to override its prior: the likelihood-ratio statistic (a p-value of
# about 1e-4), the change in log-odds, and the share of either class's occurrences. The last limits
# the number of entries per stem length to 2 / MIN_SHARE.
MIN_STATISTIC = 15.0
MIN_LOG_ODDS_CHANGE = 1.0
MIN_SHARE = 1e-6

# Scores are quantized to this step, so sums are exact regardless of a text's position in its batch.
RESOLUTION = 2.0**-12

_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]
ENTRIES_SCHEMA = pa.schema(
    {"letters": pa.int32(), "stem": pa.string(), "log_odds": pa.float64()}
)


class Lexicon(NamedTuple):
    """Toxicity scores for words and stems.

    ``entries`` holds the ``log_odds`` of each ``stem`` of length ``letters`` (0 for a whole word).
    ``drift`` is a bias added to every word's score, and is the entire score of an unmatched word.
    """

    entries: pa.Table = ENTRIES_SCHEMA.empty_table()
    drift: float = -RESOLUTION


def score_words(lexicon: Lexicon, words: pa.Array) -> np.ndarray:
    """Score each word by its own entry, falling back to its longest stem in the lexicon."""
    words = words.cast(pa.string())
    scores = np.zeros(len(words))
    for stem_length in (*STEM_LETTERS, WHOLE_WORD):
        entries = lexicon.entries.filter(
            pc.equal(lexicon.entries["letters"], stem_length)
        )
        if entries.num_rows:
            entry_indices = (
                pc.index_in(_extract_stems(words, stem_length), entries["stem"])
                .fill_null(-1)
                .to_numpy()
            )
            scores = np.where(
                entry_indices < 0, scores, entries["log_odds"].to_numpy()[entry_indices]
            )
    return np.round((scores + lexicon.drift) / RESOLUTION) * RESOLUTION


def learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on all folds.

    ``examples`` must have ``text``, ``label`` and ``fold`` columns. Words are counted once per text
    (document frequency), so a single repetitive text cannot make a word look toxic.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    schema = ", ".join(["word string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    word_counts, totals = materialize_with_metric(
        examples.mapInArrow(_count_words, schema).groupBy("word").agg(*sum_exprs),
        array(*(coalesce(F.sum(name), lit(0)) for name in _COUNT_COLUMNS)),
    )
    totals = _leave_folds_out(np.array([totals]))[0] + 1

    # Words with the same shortest stem hash to the same bucket. The sample cap bounds bucket size.
    num_buckets = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stem_bucket = pmod(
        xxhash64(substring("word", 1, STEM_LETTERS[0])), lit(num_buckets)
    )
    all_entries = (
        word_counts.groupBy(stem_bucket)
        .applyInArrow(
            lambda table: _estimate_entries(totals, table),
            "letters int, stem string, log_odds double, lexicon long, excess double",
        )
        .toArrow()
        .sort_by([("letters", "ascending"), ("stem", "ascending")])
    )

    lexicons = []
    for lexicon_index in range(FOLDS + 1):
        entries = all_entries.filter(pc.equal(all_entries["lexicon"], lexicon_index))
        # In toxic text, excess probability mass on flagged words is taken from all other words.
        excess_mass = min(max(entries["excess"].to_numpy().sum(), 4 * RESOLUTION), 0.5)
        lexicons.append(
            Lexicon(
                entries.select(ENTRIES_SCHEMA.names).combine_chunks(),
                math.log1p(-excess_mass),
            )
        )
    return lexicons


def _extract_stems(words: pa.Array, stem_length: int) -> pa.Array:
    return (
        words
        if stem_length == WHOLE_WORD
        else pc.utf8_slice_codeunits(words, 0, stem_length)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=2 * SLICE_BYTES):
        words = tokenize_words(batch["text"])
        codes, unique_words = words.encode()
        pair_keys = np.sort(codes.astype(np.int64) * len(batch) + words.rows())
        code, row_indices = np.divmod(pair_keys[is_run_start(pair_keys)], len(batch))
        column_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        counts = np.bincount(
            column_indices[row_indices] * len(unique_words) + code,
            None,
            len(_COUNT_COLUMNS) * len(unique_words),
        )
        columns = dict(
            zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), len(unique_words)))
        )
        yield pa.record_batch({"word": unique_words.cast(pa.string()), **columns})


def _leave_folds_out(counts: np.ndarray) -> np.ndarray:
    """Convert rows of ``_COUNT_COLUMNS`` to (clean, toxic) counts per row and lexicon."""
    by_fold = counts.reshape(-1, FOLDS, 2).astype(float)
    totals = by_fold.sum(1, keepdims=True)
    return np.concatenate([totals - by_fold, totals], axis=1)


def _estimate_entries(totals: np.ndarray, table: pa.Table) -> pa.Table:
    """Estimate the entries of every lexicon for one bucket of words."""
    table = table.sort_by("word")
    words = table["word"].combine_chunks()
    counts = _leave_folds_out(
        np.stack([table[name].to_numpy() for name in _COUNT_COLUMNS], axis=1)
    )
    base_rate = totals[:, 1] / totals.sum(1)
    toxic_rate = np.tile(base_rate, (len(words), 1))
    entries = []
    for stem_length in (*STEM_LETTERS, WHOLE_WORD):
        stems = _extract_stems(words, stem_length).dictionary_encode()
        stem_codes = stems.indices.to_numpy()
        run_starts = np.flatnonzero(is_run_start(stem_codes))
        observed = np.add.reduceat(counts, run_starts)
        prior = toxic_rate[run_starts]

        expected = observed.sum(2, keepdims=True) * np.stack([1 - prior, prior], axis=2)
        ratio = np.divide(
            observed, expected, out=np.ones_like(observed), where=observed > 0
        )
        posterior = (observed[..., 1] + PRIOR_STRENGTH * prior) / (
            observed.sum(2) + PRIOR_STRENGTH
        )
        # Floor at the base rate so words typical of clean text cannot offset toxic ones, and cap
        # below 1 to allow for an unseen clean occurrence.
        posterior = np.maximum(
            np.minimum(posterior, 1 - 1 / (observed.sum(2) + 2)), base_rate
        )
        is_significant = (
            (2 * (observed * np.log(ratio)).sum(2) >= MIN_STATISTIC)
            & (np.abs(_logit(posterior) - _logit(prior)) >= MIN_LOG_ODDS_CHANGE)
            & (observed >= MIN_SHARE * totals).any(2)
        )
        toxic_rate = np.where(is_significant, posterior, prior)[stem_codes]

        flag_delta = (posterior > base_rate).astype(int) - (prior > base_rate)
        stem_indices, lexicon_indices = np.nonzero(is_significant)
        entries.append(
            pa.table(
                {
                    "letters": np.full(len(stem_indices), stem_length, np.int32),
                    "stem": stems.dictionary.take(stem_indices),
                    "log_odds": (_logit(posterior) - _logit(base_rate))[is_significant],
                    "lexicon": lexicon_indices,
                    "excess": (flag_delta * np.diff(observed / totals)[..., 0])[
                        is_significant
                    ],
                }
            )
        )
    return pa.concat_tables(entries)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
