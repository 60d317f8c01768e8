"""Test toxicity scoring. All insults are synthetic variants of the nonsense word "blorf"."""

import math
import random
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, when

from rooftally.llm.queries import read_corpus_table, in_fold, toxicity_scores
from rooftally.llm.toxicity import ToxicityModel, find_maximal_segments
from rooftally.sources.filesystem import Folder
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (a, b)
        for a, b in combinations(range(start, end + 1), 2)
        if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = a, b, sum(scores[a:b])
    return [
        *reference_segments(scores, start, a),
        best,
        *reference_segments(scores, b, end),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-9, 7), max_size=24))
def test_single_pass_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    peaks = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(peaks) == reference_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Return a fitted model after a save/load round trip."""
    rng, rows, labels = random.Random(8), [], []
    for doc_id in range(1000, 1400):
        words = generate_text(doc_id, rng.randint(30, 200)).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(
                rng.randrange(len(words)), f"blorf{rng.choice(['', 's', 'ing', 'ed'])}!"
            )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    labels += [(1, 0), (2, 1), (7, 0), (7, 0), (8, None), (None, 1), (99_999, 1)]
    docs = documents(spark, rows + make_edge_case_rows())
    fitted = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows_per_class=250
    )
    model_dir = Folder(spark, str(tmp_path_factory.mktemp("toxicity")))
    fitted.save(model_dir)
    assert ToxicityModel.load(model_dir) == fitted
    return ToxicityModel.load(model_dir)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 40_000)} Blorf, you blorfing «BLORFS» {generate_text(2, 9000)} blorfed blorfish"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (40_000, 40_004),
        (49_004, 49_006),
    ]
    assert (row.predicted, row.score > 0.9) == (1, True)


def test_passage_surprisal_decreases_with_text_length(spark, model):
    rows = [
        (num_words, f"blorf blorfs {generate_text(1, num_words - 2)}")
        for num_words in (100, 10_000)
    ]
    short_doc, long_doc = sorted(model.score(documents(spark, rows)).collect())
    assert short_doc.passages[0].surprise - long_doc.passages[
        0
    ].surprise == pytest.approx(math.log(100))


def test_edge_case_rows_are_non_toxic_and_preserved(spark, model):
    docs = documents(spark, make_edge_case_rows())
    scores = model.score(docs).select("score", "predicted", size("passages")).collect()
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score < 0.1 and rest == [0, 0] for score, *rest in scores)
    docs_with_insults = documents(
        spark, [*make_edge_case_rows(), (None, "blorf blorfs blorfed")]
    )
    assert_same_rows(model.drop_toxic(docs_with_insults), docs)
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0), (5, None)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {(row.score, row.predicted) for row in model.score(docs).collect()} == {
        (0.0, 0)
    }


def test_model_trained_without_tokens_drops_no_rows(spark):
    docs = documents(spark, [(1, None), (2, "!"), (3, "?"), (4, "words")])
    model = ToxicityModel.fit(
        docs, spark.createDataFrame([(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    assert model.drop_toxic(docs).count() == 4


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = read_corpus_table(spark, sample_dir, "labels")
    scores = toxicity_scores(spark, sample_dir)
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    toxic_preds, clean_preds = (
        [row.predicted for row in held_out_rows if row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) > 0
    assert sum(clean_preds) <= 0.03 * len(clean_preds)

    read_corpus_table(spark, sample_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
