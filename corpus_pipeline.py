"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Empty input gives empty output, null text is treated as empty, and extra columns pass
through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tabsmith.llm import jobs, packing
from tabsmith.llm.corpus import (
    read_corpus,
    materialize_and_clean_shuffle,
    unnest_row,
    nest_row,
)
from tabsmith.llm.near_duplicates import drop_near_duplicates
from tabsmith.llm.repeats import deduplicate_text
from tabsmith.llm.vocabulary import Vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the ``labels`` table and drop the rows it classifies as toxic.

    Predictions depend only on the text, so duplicate rows get the same result. Empty texts are kept.
    """
    model = jobs.train_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return unnest_row(
        model.score(nest_row(docs, text=col("text"))).filter("predicted = 0")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity).

    Texts with no words are all kept. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte passage, and recompute ``n_chars``.

    A fully duplicated document is kept with empty text. Rows are deduplicated by ``doc_id``, and
    null ids are dropped.
    """
    return deduplicate_text(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id, so each source reaches its target word count.

    Null is treated as a separate source. Rows with the same ``doc_id`` get the same copy count.
    """
    return jobs.plan_mixture(jobs.compute_word_counts(docs)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the chunks from ``packing.pack``."""
    vocabulary = Vocabulary.read(jobs.TRAINING_VOCABULARY)
    return packing.pack(docs, vocabulary, jobs.EOS_TOKEN_ID, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
