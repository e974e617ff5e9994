"""Test the pipeline stages on synthetic cases. The insult in the test data is an invented word."""

import random
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest

from tabsmith.llm.corpus import SCHEMAS, materialize_and_clean_shuffle
from tabsmith.sources.storage import create_small_dataframe
from tests.llm import made_up


def write_labels(spark, output_dir, labels_by_id: dict[int, int]) -> str:
    rows = [(doc_id, 1, label) for doc_id, label in labels_by_id.items()]
    create_small_dataframe(spark, rows, SCHEMAS["labels"]).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted():
    """Return texts by ID: 60 clean, 20 toxic, plus duplicates, a shared passage and edge cases."""
    rng = random.Random(1)
    texts = {doc_id: made_up.generate_prose(rng, 150) for doc_id in range(80)}
    texts |= {doc_id: f"{texts[doc_id]}. An grulk!" for doc_id in range(60, 80)}
    passage = made_up.generate_prose(rng, 60)
    texts |= {100: texts[0], 101: made_up.replace_random_words(rng, texts[1], 1)}
    texts |= {
        102: f"{made_up.generate_prose(rng, 99)} <{passage}>",
        103: f"Before [{passage}] after",
    }
    return texts | {104: None, 105: "", 106: made_up.generate_prose(rng, 30_000)}


@pytest.fixture(scope="module")
def after(spark, planted, tmp_path_factory):
    """Return each stage's output for an input with extra columns, a duplicate row and a null ID."""
    labels = {doc_id: int(doc_id >= 60) for doc_id in range(75)}
    corpus_dir = write_labels(spark, tmp_path_factory.mktemp("corpus"), labels)
    docs = made_up.documents(
        spark, [*planted.values(), planted[5], "no id"], [*planted, 5, None]
    )
    docs = made_up.with_conflicting_columns(
        docs.replace("source2", None), "score", "predicted", "size", "kept"
    )
    input_columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = docs.collect()
        if name != "packing":
            assert docs.columns == input_columns
            made_up.assert_extra_columns_preserved(rows_by_stage[name])
    return rows_by_stage


def test_removes_labelled_and_unlabelled_toxic_documents(planted, after):
    clean_ids = [doc_id for doc_id in planted if not 60 <= doc_id < 80]
    assert Counter(row.doc_id for row in after["toxicity"]) == Counter(
        [*clean_ids, 5, None]
    )


def test_near_dedup_keeps_one_document_per_cluster(after):
    retained_ids = sorted(row.doc_id for row in after["minhash_near_dedup"])
    assert retained_ids == [*range(60), *range(102, 107)]


def test_passage_dedup_removes_only_later_occurrence(planted, after):
    rows = after["suffix_array_dedup"]
    changed = [
        (row.text, row.n_chars) for row in rows if row.text != planted[row.doc_id]
    ]
    assert (len(rows), changed) == (65, [("Before [] after", 15)])


def test_source_mixing_samples_documents_at_most_twice(after):
    sample_counts = Counter((row.doc_id, row.text) for row in after["source_mixing"])
    assert set(sample_counts) <= {
        (row.doc_id, row.text) for row in after["suffix_array_dedup"]
    }
    assert max(sample_counts.values()) == 2


def test_packing_includes_every_mixed_row(after, ids_of):
    packed = {}
    for row in sorted(after["packing"], key=lambda row: row.start):
        packed.setdefault((row.doc_id, row["copy"]), []).extend(
            np.frombuffer(row.ids, "<u4")
        )
    expected = sorted((row.doc_id, ids_of(row.text)) for row in after["source_mixing"])
    assert (
        sorted((doc_id, token_ids) for (doc_id, _), token_ids in packed.items())
        == expected
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    made_up.documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run_pipeline(spark, write_labels(spark, tmp_path, {}))
    assert result.isEmpty() and "sequence_id" in result.columns
