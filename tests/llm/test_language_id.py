import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rooftally.llm.language_id import LanguageModel
from rooftally.llm.lattice import Lattice, build_vocabulary
from rooftally.llm.queries import read_corpus_table, in_fold, language_predictions
from rooftally.sources.filesystem import Folder
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"abab", b" bbb"]
VOCABULARY = build_vocabulary(PIECES)
TOKEN_PROBABILITIES = np.random.default_rng(0).uniform(0.01, 0.3, (VOCABULARY.size, 2))

# Three languages that are made up for the tests.
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "ak ol im en ur", "cc": "до ре ми фа со"}


def enumerate_tokenizations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    fitting = [
        (number, piece) for number, piece in enumerate(PIECES) if text.startswith(piece)
    ]
    return [
        [number, *rest]
        for number, piece in fitting
        for rest in enumerate_tokenizations(text[len(piece) :])
    ]


@pytest.mark.parametrize("stretch_bytes", [1, 2, 3, 5, 256])
@settings(max_examples=100, deadline=None, database=None)
@given(words=st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=6))
def test_the_lattice_sums_over_every_spelling(stretch_bytes, words):
    with patch.multiple(
        "rooftally.llm.lattice", STRETCH_BYTES=stretch_bytes, PLACES_AT_ONCE=16
    ):
        lattice = Lattice(VOCABULARY, pa.array(words))
        table = np.log(TOKEN_PROBABILITIES).astype(np.float32)
        sums = lattice.log_likelihoods(table)
        found = lattice.expected_uses(table[:, 0], np.arange(1, len(words) + 1))
    likelihoods, uses = [], np.zeros(VOCABULARY.size)
    for count, word in enumerate(words, start=1):
        ways = enumerate_tokenizations(f" {word}".encode())
        likelihoods.append(sum(TOKEN_PROBABILITIES[way].prod(0) for way in ways))
        for way in ways:
            np.add.at(
                uses,
                way,
                count * TOKEN_PROBABILITIES[way, 0].prod() / likelihoods[-1][0],
            )
    assert sums == pytest.approx(np.log(likelihoods), abs=1e-4)
    assert found == pytest.approx(uses, abs=1e-3)


def test_a_very_long_word_is_scored_whole_without_underflow():
    table = np.full((VOCABULARY.size, 1), math.log(1e-9), np.float32)
    (likelihood,) = Lattice(VOCABULARY, pa.array(["z" * 99_999])).log_likelihoods(table)
    assert likelihood[0] == pytest.approx(100_000 * math.log(1e-9), rel=1e-4)


def test_pieces_span_the_cuts_of_a_long_word():
    word = b" " + b"ab" * 2000
    table = np.log(TOKEN_PROBABILITIES)
    sums = [np.zeros(2)]
    for end in range(1, len(word) + 1):
        fitting = [n for n, piece in enumerate(PIECES) if word.endswith(piece, 0, end)]
        sums.append(
            np.logaddexp.reduce(
                [sums[end - len(PIECES[n])] + table[n] for n in fitting]
            )
        )
    lattice = Lattice(VOCABULARY, pa.array([word[1:]]))
    assert lattice.log_likelihoods(table.astype(np.float32))[0] == pytest.approx(
        sums[-1], abs=0.01
    )


def test_a_lattice_of_no_words():
    lattice = Lattice(VOCABULARY, pa.array([], pa.string()))
    assert lattice.log_likelihoods(np.log(TOKEN_PROBABILITIES)).shape == (0, 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang, None)
        for lang in SYLLABLES
        for n in range(40)
    ]
    odd = [(None, "do re", None, None), (1, None, "dd", None), (2, "1 2 3", "ee", None)]
    return LanguageModel.fit(
        documents(spark, rows + odd), max_rows_per_language=20, iterations=2
    )


def test_the_whole_text_decides(spark, model):
    rows = [
        (n, generate_text(99, 3, syllables).upper())
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    rows.append(
        (
            3,
            f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 90_000, SYLLABLES['bb'])}",
        )
    )
    found = model.identify(documents(spark, rows)).orderBy("doc_id").collect()
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in found] == ["aa", "bb", "cc", "bb"]
    assert all(0.9 < row.score <= 1 for row in found)


def test_only_texts_without_a_letter_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (50, "12 ½ — 🏠"), (51, "漢")]
    found = model.identify(documents(spark, rows)).collect()
    assert Counter(row[:2] for row in found) == Counter(rows)
    for row in found:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert model.identify(documents(spark, [(1, None)])).first().lang_pred == "und"
    assert model.identify(documents(spark, [])).isEmpty()


def test_a_saved_model_gives_the_same_answers(spark, model, tmp_path):
    folder = Folder(spark, str(tmp_path))
    docs = documents(spark, [(1, "a"), (2, "lol"), (3, "до")])
    model.save(folder)
    assert_same_rows(LanguageModel.load(folder).identify(docs), model.identify(docs))


def test_a_model_of_an_empty_table_determines_nothing(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.identify(documents(spark, [(1, "text")])).first().lang_pred == "und"


def test_held_out_languages_are_predicted_and_never_read(spark, sample_dir, tmp_path):
    docs = read_corpus_table(spark, sample_dir)
    hidden = when(in_fold(2, 4), "hidden").otherwise(col("lang"))
    docs.withColumn("lang", hidden).write.parquet(f"{tmp_path}/documents.parquet")
    found = language_predictions(spark, str(tmp_path)).join(docs, "doc_id").collect()
    right = [row.lang_pred == row.lang for row in found if row.held_out]
    assert len(found) == docs.count()
    assert sum(right) > 0.97 * len(right) > 0
    assert "hidden" not in {row.lang_pred for row in found}
