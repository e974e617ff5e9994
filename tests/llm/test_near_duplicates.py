"""Test MinHash estimates, connected components and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabsmith.llm import jobs
from tabsmith.llm.components import connected_components
from tabsmith.llm.minhash import MinHash
from tabsmith.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tabsmith.sources.storage import create_small_dataframe
from tests.llm import made_up


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = made_up.tokenize_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) > 0
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    components = find_connected_components(shingle_sets, edges)
    return sorted(
        (i, len(shingle_sets[i]), components[i], i == components[i])
        for i in shingle_sets
    )


def collect_near_duplicates(
    spark, texts: dict[int, str | None], minhash: MinHash
) -> list[tuple]:
    docs = made_up.documents(spark, texts.values(), texts)
    return sorted(map(tuple, find_near_duplicates(docs, minhash).collect()))


@pytest.mark.parametrize("size", [5, 40, 2000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for trial in range(100):
        words = [f"w{trial}_{i}" for i in range(size)]
        texts = pa.array([" ".join(words), " ".join(words[: size * 4 // 5])])
        full_signature, subset_signature = minhash.signatures(
            minhash.shingle_sets(texts)
        )
        match_rates.append(np.mean(full_signature == subset_signature))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.015)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted((a, b) for a, b in expected.items() if a != b)


@pytest.mark.parametrize("width", [2, 5])
def test_duplicates_edit_chains_and_templates_match_brute_force(spark, width):
    rng = random.Random(width)
    original, template, long_text = (
        made_up.generate_prose(rng, n) for n in (200, 100, 60_000)
    )
    chain = [made_up.generate_prose(rng, 200)]
    for _ in range(12):
        chain.append(made_up.replace_random_words(rng, chain[-1], 16 // width))
    texts = [
        *made_up.EDGE_CASE_TEXTS * 2,
        *[original] * 60,
        original.replace("an", "AN").replace(" ", "\t "),
        *(
            made_up.replace_random_words(rng, original, rng.randint(1, 30 // width))
            for _ in range(60)
        ),
        *(
            f"{template} {made_up.generate_prose(rng, rng.randint(8, 30))}"
            for _ in range(60)
        ),
        *chain,
        long_text,
        made_up.replace_random_words(rng, long_text, 500),
        long_text[: len(long_text) * 3 // 4],
    ]
    texts_by_id = dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))
    assert collect_near_duplicates(
        spark, texts_by_id, MinHash(width)
    ) == brute_force_near_duplicates(texts_by_id, width)


def test_finds_pairs_missed_by_bucket_anchor_comparison(spark):
    class SingleBucketMinHash(MinHash):
        def buckets(self, shingle_sets):
            return np.zeros((len(shingle_sets.sizes), self.bands), np.uint64)

    rng = random.Random(3)
    originals = [made_up.generate_prose(rng, rng.randint(20, 80)) for _ in range(25)]
    texts = [
        made_up.replace_random_words(rng, text, rng.randint(0, 3))
        for text in originals * 5
    ]
    # The first pair is exactly at the similarity threshold; the second is just below it.
    texts += ["a b c d e f", "a b c d e", "k l m n o", "k l m n"]
    texts_by_id = dict(enumerate(texts))
    actual = collect_near_duplicates(
        spark, texts_by_id, SingleBucketMinHash(2, bands=1)
    )
    assert actual == brute_force_near_duplicates(texts_by_id, 2)
    assert [is_kept for *_, is_kept in actual[-4:]] == [True, False, True, True]


def test_deduplication_keeps_one_row_per_group_and_id_with_all_columns(spark):
    texts = ["same words here", "Same words here", None, "", "first", "second", "no id"]
    docs = made_up.with_conflicting_columns(
        made_up.documents(spark, texts, [2, 1, 3, 4, 5, 5, None]), "kept"
    )
    result = drop_near_duplicates(docs)
    rows = sorted(result.collect())
    assert result.columns == docs.columns
    assert [row[:2] for row in rows] == [
        (1, texts[1]),
        (3, None),
        (4, ""),
        (5, "first"),
    ]
    made_up.assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_near_duplicates(spark, {}, MinHash()) == []


def test_job_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in made_up.read_supplied_rows(corpus)}
    actual = sorted(map(tuple, jobs.near_duplicate_groups(spark, corpus).collect()))
    assert actual == brute_force_near_duplicates(texts, 2)
