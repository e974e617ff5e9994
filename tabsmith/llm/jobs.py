"""Jobs that run the corpus operators with production settings on the tables in a directory.

Vocabulary files are read from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, get, lit

from tabsmith.llm import chat, mixing, packing, quality, repeats, sharding
from tabsmith.llm.corpus import (
    read_corpus,
    materialize_and_clean_shuffle,
    text_or_empty,
    word_count,
)
from tabsmith.llm.fingerprints import BottomK
from tabsmith.llm.minhash import MinHash
from tabsmith.llm.near_duplicates import find_near_duplicates
from tabsmith.llm.token_files import TokenFiles
from tabsmith.llm.toxicity import ToxicityModel
from tabsmith.llm.vocabulary import Vocabulary
from tabsmith.operators.ordering import with_row_number
from tabsmith.sources.storage import create_scratch_dir

TRAINING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
NUM_SHARDS = 40
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each 100-byte passage, and report removals per document."""
    return repeats.remove_repeats(
        read_corpus(spark, data_dir), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to seekable files, read them back, and report each document's offset."""
    vocabulary = Vocabulary.read(TRAINING_VOCABULARY, tokenizer_dir)
    tokens_dir = f"{output_dir or create_scratch_dir(spark)}/tokens"
    dataset = TokenFiles.write(
        read_corpus(spark, data_dir), tokens_dir, vocabulary, EOS_TOKEN_ID
    )
    return dataset.read(spark).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into 40 shards with equal row counts, and report the assignments.

    The balancing strategy, ``law``, is 'rows'. Changing the shard count requires a full reshuffle,
    so ``grown_shard`` (a document's shard after adding shards) is always null.
    """
    sharded = sharding.assign_shards(read_corpus(spark, data_dir), NUM_SHARDS)
    if output_dir:
        sharding.write_shards(sharded, f"{output_dir}/shards")
        sharded = spark.read.schema(sharded.schema).parquet(f"{output_dir}/shards")
    return sharded.withColumn("bytes", text_or_empty().cast("binary")).selectExpr(
        "doc_id",
        "length(bytes) + 16L AS size",
        "crc32(bytes) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def fertility_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Check document quality using word counts and per-language token fertility bands."""
    vocabularies = [
        Vocabulary.read(name, tokenizer_dir) for name in QUALITY_VOCABULARIES
    ]
    docs = read_corpus(spark, data_dir).select("doc_id", "lang", "source", "text")
    metrics = materialize_and_clean_shuffle(
        quality.add_quality_metrics(docs, vocabularies).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_columns = "lang", "script", *quality.MARGINS, "out_of_band"
    evaluated = quality.Bands.fit(metrics).judge(metrics)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", *reason_columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% word bigram similarity, and keep the first of each group."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), MinHash(shingle_words=2), threshold=0.8
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    if output_dir:
        model.save(spark, f"{output_dir}/toxicity.json")
    held_out = _is_holdout().alias("held_out")
    return model.score(docs).select(
        "doc_id", held_out, "score", "predicted", "offending"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight to 150% of the total word count; report words sampled per document."""
    word_counts = compute_word_counts(read_corpus(spark, data_dir))
    sampled_words = "size * copies AS taken"
    planned = plan_mixture(word_counts).with_copies(word_counts)
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and report each chunk's position."""
    vocabulary = Vocabulary.read(TRAINING_VOCABULARY, tokenizer_dir)
    chunks = packing.pack(
        read_corpus(spark, data_dir), vocabulary, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    if output_dir:
        chunks = materialize_and_clean_shuffle(chunks)
        packing.assemble_sequences(chunks, EOS_TOKEN_ID, SEQUENCE_LENGTH).write.parquet(
            f"{output_dir}/sequences"
        )
    position_columns = "doc_tokens", "sequence_id", "offset"
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *position_columns
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and estimate how many distinct five-word shingles it has."""
    sketched = BottomK().fingerprint(read_corpus(spark, data_dir))
    return sketched.select("doc_id", "fingerprint", "n_shingles")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with turn markers, and compute its loss spans."""
    return chat.format_conversations(
        chat.turns_to_events(read_corpus(spark, data_dir, "conversations"))
    )


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the corpus jobs, keyed by name."""
    jobs = (
        repeated_passages,
        token_files,
        shuffled_shards,
        fertility_quality,
        near_duplicate_groups,
        toxicity_scores,
        source_mix,
        packed_sequences,
        document_fingerprints,
        formatted_conversations,
    )
    return {job.__name__: job for job in jobs}


def get_equivalent_sql() -> dict[str, str]:
    """Return equivalent DuckDB SQL by job name. The queries read a view named ``documents``."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(
            (files("tabsmith.llm") / "sql").iterdir(), key=lambda file: file.name
        )
    }


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return ToxicityModel.fit(docs, labels.filter(~_is_holdout()))


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Count each document's words once, and materialize the result as ``doc_id, source, size``."""
    return materialize_and_clean_shuffle(
        docs.select("doc_id", "source", word_count().alias("size"))
    )


def plan_mixture(word_counts: DataFrame) -> mixing.Mixture:
    """Fit the production mixture from each document's ``size``; a null source is weighted last."""
    sources = with_row_number(
        mixing.compute_source_sizes(word_counts), [asc_nulls_last("source")], "number"
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("number") % len(SOURCE_WEIGHTS)).cast("int")
    )
    [total_words] = sources.agg(F.sum("source_size")).first()
    weights = sources.select("source", weight.alias("weight"))
    return mixing.Mixture.fit(
        word_counts, weights, MIX_BUDGET * (total_words or 0), MAX_EPOCHS
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
