"""Test toxicity scoring and held-out accuracy. The insults in the test data are invented words."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tabsmith.llm import jobs
from tabsmith.llm.corpus import read_corpus
from tabsmith.llm.toxicity import ToxicityModel
from tabsmith.sources.storage import create_small_dataframe
from tests.llm import made_up

INSULTS = ["grulk", "zorvish", "zorvling", "plaxhead"]


def make_labels_df(spark, labels: list[int | None]):
    return create_small_dataframe(spark, enumerate(labels), "doc_id bigint, toxic int")


def parameters(model: ToxicityModel) -> tuple:
    return model.features.tolist(), model.weights.tolist()


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents, a fifth of which have one toxic sentence, and document-level labels."""
    rng = random.Random(1)
    labels = [int(doc_id % 5 == 0) for doc_id in range(400)]
    sentences = [
        f"{made_up.generate_prose(rng, 3)} {rng.choice(INSULTS) * label}"
        for label in labels
    ]
    texts = [
        f"{made_up.generate_prose(rng, 60)}. {sentence}. {made_up.generate_prose(rng, 60)}"
        for sentence in sentences
    ]
    edge_cases = [*made_up.EDGE_CASE_TEXTS, "unknown label", "impossible label"]
    labels += [0] * len(made_up.EDGE_CASE_TEXTS) + [None, 7, 1]
    return made_up.documents(spark, texts + edge_cases), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityModel.fit(*examples)


def test_locates_toxic_sentences_in_texts_of_any_length(spark, model):
    clean_text = made_up.generate_prose(random.Random(2), 3000)
    texts = [
        clean_text,
        "İ🙂 èr on. An “GRULK” ti!  Ment ou?\nzorvling",
        f"{clean_text * 100}. Ti plaxhead.",
        "An unseen form: zorvest.",
    ]
    rows = sorted(model.score(made_up.documents(spark, texts)).collect())
    assert [row.predicted for row in rows] == [0, 1, 1, 1]
    sentences = [
        [row.text[start:end].strip() for start, end, _ in row.offending] for row in rows
    ]
    assert sentences == [
        [],
        ["An “GRULK” ti!", "zorvling"],
        ["Ti plaxhead."],
        [texts[3]],
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = ToxicityModel(model.features, model.weights / 2)
    docs = made_up.documents(
        spark, ["An grulk.", "Er zorvish!", "An grulk. Er zorvish! On ti."]
    )
    first, second, combined = (
        row.score for row in sorted(scaled_model.score(docs).collect())
    )
    assert (
        combined == pytest.approx(1 - (1 - first) * (1 - second))
        and 0.05 < first < combined < 0.95
    )


def test_scores_all_edge_case_rows(spark, model):
    docs = made_up.documents(
        spark, made_up.EDGE_CASE_TEXTS * 2, [None, 1] * len(made_up.EDGE_CASE_TEXTS)
    )
    rows = model.score(
        made_up.with_conflicting_columns(docs, "score", "predicted")
    ).collect()
    assert [row.predicted for row in rows] == [0] * 2 * len(made_up.EDGE_CASE_TEXTS)
    assert all(row.score == 0 for row in rows if not made_up.tokenize_words(row.text))
    made_up.assert_extra_columns_preserved(rows)
    assert [
        row.score for row in model.score(made_up.documents(spark, [None])).collect()
    ] == [0]


def test_model_ignores_partitioning_and_duplicates_and_round_trips(
    spark, examples, model, tmp_path
):
    docs, labels = examples
    docs = made_up.with_conflicting_columns(
        docs.union(docs).repartition(5), "toxic", "size"
    )
    ToxicityModel.fit(docs, labels.union(labels)).save(spark, f"{tmp_path}/model.json")
    assert parameters(
        ToxicityModel.load(spark, f"{tmp_path}/model.json")
    ) == parameters(model)


def test_predicts_no_toxicity_without_toxic_training_examples(spark, examples):
    docs, labels = examples
    empty_df = made_up.documents(spark, [])
    assert ToxicityModel.fit(empty_df, labels).score(empty_df).collect() == []
    model = ToxicityModel.fit(docs, labels, max_bytes=10)
    assert model.score(docs).filter("predicted = 1").count() == 0


def test_job_meets_held_out_f1_threshold_without_label_leakage(spark, corpus, tmp_path):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.toxicity_scores(spark, corpus, str(tmp_path)).collect()
    }
    assert len(rows_by_id) == len(made_up.read_supplied_rows(corpus))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )
    confusion = Counter(
        (label["toxic"], rows_by_id[label["doc_id"]].predicted)
        for label in made_up.read_supplied_rows(corpus, "labels")
        if rows_by_id[label["doc_id"]].held_out
    )
    assert (
        confusion[1, 1] / (confusion[1, 1] + (confusion[0, 1] + confusion[1, 0]) / 2)
        >= 0.8
    )

    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = read_corpus(spark, corpus, "labels").withColumn("toxic", flipped_label)
    retrained_model = jobs.train_toxicity(read_corpus(spark, corpus), labels)
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/toxicity.json")
    assert np.array_equal(retrained_model.weights, loaded_model.weights)
