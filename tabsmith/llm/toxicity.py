"""Document- and sentence-level toxicity classification using multiple-instance learning.

Labels exist only for whole documents, but a document is toxic if any one sentence is. A logistic
model scores each sentence, and the document score is their noisy-OR: one minus the probability
that all are non-toxic. Fitting that score to the labels trains the sentence model.

A sentence's features are its terms (lowercased alphanumeric runs) and their byte prefixes, which
let the model generalize across forms of a stem. Weights are non-negative, and a sentence with no
weighted features scores 0, so benign text can neither dilute nor inflate a document's score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, octet_length

from tabsmith.functions.draws import random_bits, uniform
from tabsmith.llm.corpus import materialize_and_clean_shuffle, text_or_empty
from tabsmith.llm.words import (
    PREFIX_BYTE_MASKS,
    Spans,
    Texts,
    counts_to_offsets,
    mix64,
    uint64_windows,
    group_indices,
    positions_in_group,
    segment_sums,
)
from tabsmith.llm.workers import (
    ColumnBatch,
    run_slices,
    text_slices,
    with_computed_columns,
)
from tabsmith.operators.splitting import DEFAULT_SEED
from tabsmith.sources.storage import read_json, create_small_dataframe, write_json

_PREFIX_BYTES = range(4, 9)
# Candidate feature thresholds: toxic document frequency, and ratio of toxic to non-toxic rates.
_MIN_DOC_FREQUENCY = 3
_MIN_RATIO = 2
# Intercept: a sentence's log-odds are this plus the weights of its features.
_PRIOR_LOG_ODDS = -8.0
# Fraction of a toxic document's sentences dropped at each step. Without dropout, the model would
# not need to learn an insult that always co-occurs with another.
_DROPOUT_RATE = 0.3
_MIN_LEAK = 0.005
_SCORE_SCHEMA = """
    score double, predicted int, offending array<struct<start: int, end: int, score: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier defined by hashed ``features`` and their ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_bytes: int = 32_000_000,
        penalty: float = 0.04,
        steps: int = 300,
        seed: int = DEFAULT_SEED,
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Training uses a seeded sample of at most ``max_documents`` whole texts and ``max_bytes``
        in total. Duplicate texts count once, as toxic if any copy is labelled toxic. ``penalty`` is
        the L1 penalty in nats per unit of weight, scaled up for features that may be spurious.
        If the sample lacks either class, every score is 0.
        """
        sample = _sample_labelled_docs(docs, labels, max_documents, max_bytes, seed)
        is_toxic = sample["toxic"].to_numpy().astype(bool)
        if is_toxic.all() or not is_toxic.any():
            return cls(np.zeros(0, np.uint64), np.zeros(0))
        return _train(sample["text"], is_toxic, penalty, steps, seed)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if the score is at least 0.5) and ``offending``.

        ``offending`` lists sentences as ``(start, end, score)``, with zero-based code point
        offsets. It includes those scoring at least 0.5, and always the highest-scoring sentence of
        a document predicted toxic. Scoring reads only the text, without truncation or a shuffle.
        Null or blank text scores 0.
        """
        return with_computed_columns(
            docs, self._score, _SCORE_SCHEMA, _valid_utf8_text()
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model to a new JSON file."""
        write_json(
            spark, location, list(zip(self.features.tolist(), self.weights.tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        weights = dict(read_json(spark, location))
        return cls(np.array([*weights], np.uint64), np.array([*weights.values()]))

    def _score(self, texts: pa.Array) -> ColumnBatch:
        bags = _Terms.of(texts).bags(self.features)
        evidence = np.bincount(
            bags.sentence, self.weights[bags.feature], bags.bounds[-1]
        )
        hazards = _hazards(evidence)
        sentence_scores = -np.expm1(-hazards)
        scores = -np.expm1(-segment_sums(hazards, bags.bounds))

        doc_idx = group_indices(np.diff(bags.bounds))
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        is_offending = (scores[doc_idx] >= 0.5) & (
            sentence_scores >= np.minimum(max_scores[doc_idx], 0.5)
        )
        span_fields = [
            *_code_point_spans(Texts.of(texts), is_offending),
            sentence_scores[is_offending],
        ]
        offending = pa.ListArray.from_arrays(
            counts_to_offsets(segment_sums(is_offending, bags.bounds)).astype(np.int32),
            pa.StructArray.from_arrays(span_fields, ["start", "end", "score"]),
        )
        predicted = (scores >= 0.5).astype(np.int32)
        return {"score": scores, "predicted": predicted, "offending": offending}


class _Bags(NamedTuple):
    """Sparse ``(sentence, feature)`` occurrences, with per-text sentence offsets in ``bounds``."""

    sentence: np.ndarray
    feature: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["_Bags"]) -> "_Bags":
        offsets = accumulate((part.bounds[-1] for part in parts), initial=0)
        return cls(
            np.concatenate(
                [part.sentence + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.feature for part in parts]),
            counts_to_offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
        )


class _Terms(NamedTuple):
    """Sparse ``(sentence, term)`` occurrences, with a zero-padded ``features`` row per term."""

    sentence: np.ndarray
    term: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        view = Texts.of(pc.utf8_lower(texts))
        sentences = _split_sentences(view)
        terms = view.numbered(_term_byte_mask(view.data))
        distinct = Texts.of(terms.distinct)
        starts = distinct.offsets[:-1]
        ends = distinct.offsets[1:]
        leading_bytes = uint64_windows(distinct.data)[starts]
        prefixes = [
            mix64(leading_bytes & PREFIX_BYTE_MASKS[n]) * (ends - starts >= n)
            for n in _PREFIX_BYTES
        ]
        features = np.stack([distinct.hashes(starts, ends), *prefixes], axis=1)
        terms_per_sentence = np.diff(
            np.searchsorted(terms.spans.starts, sentences.ends), prepend=0
        )
        return cls(
            group_indices(terms_per_sentence), terms.codes, features, sentences.bounds
        )

    def bags(self, known_features: np.ndarray) -> _Bags:
        indices = (
            pc.index_in(self.features.ravel(), pa.array(known_features))
            .fill_null(-1)
            .to_numpy()
        )
        matches_per_term = (indices.reshape(self.features.shape) >= 0).sum(axis=1)
        counts = matches_per_term[self.term]
        starts = counts_to_offsets(matches_per_term)[self.term]
        feature_idx = indices[indices >= 0][positions_in_group(counts, starts)]
        return _Bags(np.repeat(self.sentence, counts), feature_idx, self.bounds)

    def by_text(self) -> np.ndarray:
        """Return the distinct features of each text, concatenated."""
        doc_idx = group_indices(np.diff(self.bounds))[self.sentence]
        doc_features = [
            np.unique(self.features[self.term[rows]]) for rows in run_slices(doc_idx)
        ]
        return np.concatenate([np.zeros(0, np.uint64), *doc_features])


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _term_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of a-z, 0-9 and non-ASCII characters outside the punctuation blocks."""
    mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for first_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        mask[np.flatnonzero(data == first_byte)[:, None] + np.arange(length)] = False
    return mask


def _split_sentences(view: Texts) -> Spans:
    """Split texts into sentences at line breaks and at whitespace after '.', '!' or '?'."""
    data = view.data
    after_terminator = np.append(
        False, (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    after_terminator[view.offsets] = False
    in_word = view.in_word()
    starts, ends, bounds = view.runs(
        in_word | ~after_terminator[:-1] & (data != ord("\n"))
    )
    has_words = np.logical_or.reduceat(in_word, starts)
    return Spans(
        starts[has_words],
        ends[has_words],
        counts_to_offsets(segment_sums(has_words, bounds)),
    )


def _code_point_spans(view: Texts, mask: np.ndarray) -> list[np.ndarray]:
    """Return the start and end code point offsets of the selected sentences within their texts."""
    sentences = _split_sentences(view)
    continuations = np.flatnonzero(view.data & 0xC0 == 0x80)
    doc_offsets = view.offsets[group_indices(sentences.counts)]
    doc_start, start, end = (
        byte_offsets[mask] - np.searchsorted(continuations, byte_offsets[mask])
        for byte_offsets in (doc_offsets, sentences.starts, sentences.ends)
    )
    return [(start - doc_start).astype(np.int32), (end - doc_start).astype(np.int32)]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    valid_labels = materialize_and_clean_shuffle(
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Pre-filter to about twice the limit to bound the input of the task that applies the limit.
    draw = uniform(seed, "labels", "doc_id")
    fraction = 2 * max_documents / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(draw < fraction).orderBy(draw).limit(max_documents)
    )
    texts = materialize_and_clean_shuffle(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(_valid_utf8_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumns(
            {"draw": random_bits(seed, "texts", "text"), "size": octet_length("text")}
        )
    )
    remaining_bytes, selected_draws = max_bytes, []
    for draw, size in texts.select("draw", "size").orderBy("draw").head(max_documents):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_draws.append((draw,))
    draws_df = create_small_dataframe(docs.sparkSession, selected_draws, "draw bigint")
    return texts.join(draws_df, "draw", "semi").orderBy("draw").toArrow()


def _iter_term_batches(texts: pa.ChunkedArray, mask: np.ndarray) -> Iterator[_Terms]:
    for rows in text_slices(texts):
        yield _Terms.of(texts[rows].filter(mask[rows]).combine_chunks())


def _select_candidate_features(
    texts: pa.ChunkedArray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts, and an uncertainty score for each.

    Uncertainty exceeds 1 if a feature is not significant at the 5% level after correcting for
    multiple comparisons.
    """
    hashes = np.concatenate(
        [terms.by_text() for terms in _iter_term_batches(texts, is_toxic)]
    )
    features, doc_freq = np.unique(hashes[hashes > 0], return_counts=True)
    features, doc_freq = (
        features[doc_freq >= _MIN_DOC_FREQUENCY],
        doc_freq[doc_freq >= _MIN_DOC_FREQUENCY],
    )

    def count_occurrences(mask: np.ndarray) -> tuple[np.ndarray, int]:
        counts, n_terms = np.full(len(features), 1e-9), 1
        for terms in _iter_term_batches(texts, mask):
            counts += np.bincount(terms.bags(features).feature, minlength=len(features))
            n_terms += len(terms.term)
        return counts, n_terms

    (toxic_counts, toxic_terms), (benign_counts, benign_terms) = count_occurrences(
        is_toxic
    ), count_occurrences(~is_toxic)
    observed = np.array([toxic_counts, benign_counts]) / (toxic_counts + benign_counts)
    expected = np.array([[toxic_terms], [benign_terms]]) / (toxic_terms + benign_terms)
    # A likelihood-ratio test that counts each toxic text once, regardless of term frequency.
    log_likelihood_ratio = (
        doc_freq / observed[0] * (observed * np.log(observed / expected)).sum(axis=0)
    )
    is_candidate = (
        toxic_counts / toxic_terms >= _MIN_RATIO * benign_counts / benign_terms
    )
    return (
        features[is_candidate],
        np.log1p(20 * len(features)) / log_likelihood_ratio[is_candidate],
    )


def _train(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, penalty: float, steps: int, seed: int
) -> ToxicityModel:
    """Minimize document log loss plus the L1 penalty with Adam, clipping weights at 0."""
    features, uncertainty = _select_candidate_features(texts, is_toxic)
    l1_penalties = penalty * (1 + uncertainty) ** 2
    term_batches = _iter_term_batches(texts, np.ones(len(texts), bool))
    bags = _Bags.joined([terms.bags(features) for terms in term_batches])
    active_sentences, sentence_idx = np.unique(bags.sentence, return_inverse=True)
    doc_idx = group_indices(np.diff(bags.bounds))[active_sentences]
    rng = np.random.default_rng(seed)

    def compute_gradient(keep_mask: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient and each text's total hazard over the selected sentences."""
        evidence = np.bincount(sentence_idx, weights[bags.feature], len(doc_idx))
        total_hazard = np.minimum(
            np.bincount(doc_idx, keep_mask * _hazards(evidence), len(is_toxic)) + leak,
            50,
        )
        hazard_grad = np.where(is_toxic, -1 / np.expm1(total_hazard), 1)
        evidence_grad = (
            hazard_grad[doc_idx] * keep_mask / (1 + np.exp(-_PRIOR_LOG_ODDS - evidence))
        )
        return (
            np.bincount(bags.feature, evidence_grad[sentence_idx], len(features)),
            total_hazard,
        )

    # The noisy-OR leak is the hazard of a toxic label that the text does not explain. It is held
    # at its minimum during warm-up, so that the feature weights are fitted first.
    leak = _MIN_LEAK
    weights, momentum, second_moment = np.zeros((3, len(features)))
    for step in range(steps):
        dropout_grad, _ = compute_gradient(
            ~is_toxic[doc_idx] | (rng.random(len(doc_idx)) >= _DROPOUT_RATE)
        )
        full_grad, total_hazard = compute_gradient(True)
        # Uncertain features skip dropout, so they gain weight only from otherwise unexplained texts.
        gradient = np.where(uncertainty < 1, dropout_grad, full_grad) + l1_penalties
        momentum += 0.2 * (gradient - momentum)
        second_moment += 0.1 * (gradient**2 - second_moment)
        # The large epsilon damps updates to rare features, so that common ones are learned first.
        weights = np.maximum(
            weights - (1 - step / steps) * momentum / (np.sqrt(second_moment) + 0.5), 0
        )
        if 4 * step > steps:
            leak = max(
                np.sum(leak / -np.expm1(-total_hazard[is_toxic])) / len(is_toxic),
                _MIN_LEAK,
            )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - score)`` per sentence: additive under noisy-OR, and 0 without evidence."""
    return np.logaddexp(0, _PRIOR_LOG_ODDS + evidence) - np.logaddexp(
        0, _PRIOR_LOG_ODDS
    )
