"""Cluster near-duplicate documents using MinHash LSH buckets and star graphs of candidate edges.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives whose signatures match in a band share a bucket (see ``minhash``).
3. Each bucket forms a star graph, pairing its most typical member with each of the others. This
   adds at most one candidate edge per document and band, regardless of bucket size.
4. Edges are verified against the full shingle sets and grouped into connected components.
5. Two members that do not match the centre may still match each other. When a star's members end
   up in multiple components, an exact prefix filter finds the remaining edges among them.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabsmith.functions import sql
from tabsmith.llm.components import connected_components
from tabsmith.llm.corpus import (
    join_aggregate,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
)
from tabsmith.llm.minhash import MinHash
from tabsmith.llm.workers import ColumnBatch, map_batches, slice_batches

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)
_SHINGLE_SET_SCHEMA = "doc_id bigint, shingles array<bigint>"


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id, n_shingles, component_id, kept``. Each connected component is identified by
    its smallest id, and that document is the one kept. Null or blank texts never match. Rows are
    first deduplicated with ``corpus.deduplicate_by_id``.
    """
    return _cluster_documents(deduplicate_by_id(docs), minhash, threshold)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), threshold: float = 0.8
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_and_clean_shuffle(
        _cluster_documents(docs, minhash, threshold).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "anti").select(*sql.names(docs.columns))


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("bigint"), "text")

    signatures = materialize_and_clean_shuffle(
        map_batches(texts, partial(_compute_signatures, minhash), _SIGNATURE_SCHEMA)
    )
    non_empty = signatures.filter("n_shingles > 0")
    representatives = non_empty.groupBy("digest").agg(
        *sql.aliased_columns(node="min(doc_id)", n="count(*)")
    )
    exact_duplicates = join_aggregate(
        non_empty, representatives.filter("n > 1"), "digest"
    ).filter("doc_id > node")
    exact_duplicates = materialize_and_clean_shuffle(
        exact_duplicates.select("doc_id", "node")
    )

    stars = _build_bucket_stars(non_empty.join(exact_duplicates, "doc_id", "anti"))
    candidate_ids = stars.selectExpr(
        "explode(array(doc_id, centre)) AS doc_id"
    ).distinct()
    candidates = texts.join(materialize_and_clean_shuffle(candidate_ids), "doc_id")
    shingle_sets = materialize_and_clean_shuffle(
        map_batches(
            candidates, partial(_compute_shingle_sets, minhash), _SHINGLE_SET_SCHEMA
        )
    )

    edges = stars.selectExpr("doc_id AS a", "centre AS b")
    components = connected_components(
        _verify_candidate_pairs(edges, shingle_sets, min_jaccard)
    )
    unresolved = materialize_and_clean_shuffle(_find_unresolved_docs(stars, components))
    if not unresolved.isEmpty():
        pairs = _prefix_filter_pairs(
            shingle_sets.join(unresolved, "doc_id"), min_jaccard
        )
        components = connected_components(
            _verify_candidate_pairs(pairs, shingle_sets, min_jaccard).union(components)
        )

    return (
        signatures.join(exact_duplicates, "doc_id", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(node, doc_id) AS node")
        .join(components, "node", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(component, node) AS component_id")
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def _build_bucket_stars(signatures: DataFrame) -> DataFrame:
    """Return ``bucket, centre, doc_id`` for each bucket member other than the centre.

    The centre is the member whose shared buckets have the largest total size. Among edited copies,
    that is the one closest to the original, which the others are most likely to match.
    """
    members = signatures.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*sql.aliased_columns(n="count(*)"))
        .filter("n > 1")
    )
    collisions_expr = "sum(n) OVER (PARTITION BY doc_id) AS company"
    members = materialize_and_clean_shuffle(
        join_aggregate(members, shared_buckets, "bucket").selectExpr(
            "bucket", "doc_id", collisions_expr
        )
    )
    centre = expr("min(struct(-company, doc_id)).doc_id AS centre")
    centres = members.groupBy("bucket").agg(centre)
    return materialize_and_clean_shuffle(
        join_aggregate(members, centres, "bucket")
        .filter("doc_id != centre")
        .drop("company")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the pairs ``a, b`` whose full shingle sets meet the Jaccard threshold.

    ``b`` may be the centre of a huge star, so it is joined last to avoid shuffling its set per pair.
    """
    intersection_size = "bigint(size(array_intersect(set_a, set_b)))"
    return (
        pairs.distinct()
        .join(shingle_sets.toDF("a", "set_a"), "a")
        .join(shingle_sets.toDF("b", "set_b"), "b")
        .filter(
            _meets_jaccard_threshold(
                min_jaccard, intersection_size, "bigint(size(set_a)) + size(set_b)"
            )
        )
        .select("a", "b")
    )


def _find_unresolved_docs(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id, component`` for each leaf of a star whose leaves span multiple components."""
    leaves = stars.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).selectExpr("bucket", "doc_id", "coalesce(component, doc_id) AS component")
    bucket_flags = leaves.groupBy("bucket").agg(
        *sql.aliased_columns(mixed="min(component) < max(component)")
    )
    unresolved = join_aggregate(leaves, bucket_flags.filter("mixed"), "bucket")
    return unresolved.select("doc_id", "component").distinct()


def _prefix_filter_pairs(shingle_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find all cross-component candidate pairs ``a, b`` by prefix filtering (Xiao et al., 2008).

    Shingles are ordered rarest first. The overlap of two sets is bounded by the number of shingles
    each has ``left`` from their first common one, so that shingle must be in a prefix of both, with
    a shorter prefix for the smaller set ``b``. Shingles are joined to other components before
    individual documents, so pairs within a large duplicate cluster are never enumerated.
    """
    shingles = shingle_sets.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS n",
        "explode(shingles) AS shingle",
    )
    shingle_aggs = sql.aliased_columns(
        uses="count(*)", crosses="min(component) < max(component)"
    )
    cross_component = shingles.groupBy("shingle").agg(*shingle_aggs).filter("crosses")
    remaining_expr = "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY uses DESC, shingle)) AS left"
    prefixes = materialize_and_clean_shuffle(
        join_aggregate(shingles, cross_component, "shingle")
        .selectExpr("shingle", "doc_id", "component", "n", remaining_expr)
        .filter(_meets_jaccard_threshold(min_jaccard, "left", "n + left"))
    )

    a = prefixes.toDF("shingle", "a", "component_a", "n_a", "left_a")
    b = prefixes.toDF("shingle", "b", "component_b", "n_b", "left_b")
    b = b.filter(_meets_jaccard_threshold(min_jaccard, "left_b", "2 * n_b"))
    component_bounds = sql.aliased_columns(n_b="min(n_b)", left_b="max(left_b)")
    can_match = "n_b <= n_a AND " + _meets_jaccard_threshold(
        min_jaccard, "least(left_a, left_b)", "n_a + n_b"
    )
    return (
        a.join(b.groupBy("shingle", "component_b").agg(*component_bounds), "shingle")
        .filter(f"component_a != component_b AND {can_match}")
        .drop("n_b", "left_b")
        .join(b, ["shingle", "component_b"])
        .filter(can_match)
        .select("a", "b")
    )


def _meets_jaccard_threshold(
    min_jaccard: Fraction, intersection_size: str, size_sum: str
) -> str:
    """Build a SQL predicate for Jaccard similarity >= ``min_jaccard``, using integer arithmetic."""
    return f"{min_jaccard.numerator + min_jaccard.denominator} * {intersection_size} >= {min_jaccard.numerator} * ({size_sum})"


def _compute_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in slice_batches(batches):
        shingle_sets = minhash.shingle_sets(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes,
            "digest": shingle_sets.digests(),
            "buckets": _to_list_array(
                minhash.buckets(shingle_sets), np.arange(len(batch) + 1) * minhash.bands
            ),
        }


def _compute_shingle_sets(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in slice_batches(batches):
        yield {
            "doc_id": batch["doc_id"],
            "shingles": _to_list_array(*minhash.shingle_sets(batch["text"])),
        }


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), hashes.ravel().view(np.int64)
    )
