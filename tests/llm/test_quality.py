"""Test quality metrics against a Python reference, and bands fitted per language and script."""

import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col, expr

from tabsmith.llm import jobs
from tabsmith.llm.quality import Bands, add_quality_metrics
from tabsmith.llm.vocabulary import Vocabulary
from tests.llm import made_up

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.read(name) for name in jobs.QUALITY_VOCABULARIES]


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = made_up.tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if made_up.tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_noisy_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic low-quality text by appending random symbols to every word."""
    words = made_up.tokenize_words(made_up.generate_prose(rng, n_words))
    return " ".join(word + "".join(rng.choices("#*$%&", k=3)) for word in words)


def collect_keep_flags(docs, vocabularies) -> list[bool]:
    metrics_df = add_quality_metrics(docs, vocabularies)
    return [
        row.kept for row in sorted(Bands.fit(metrics_df).judge(metrics_df).collect())
    ]


def test_counts_and_token_metrics_match_python_reference(spark, vocabularies):
    rng = random.Random(1)
    texts = [
        *made_up.EDGE_CASE_TEXTS * 2,
        "a b c\n \na b c\n \na b c\r\n#*$ %&|<>",
        "x y z",
        "x y z",
        made_up.generate_prose(rng, 200_000),
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    rows = add_quality_metrics(
        made_up.documents(spark, texts), vocabularies[:1]
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force_quality_metrics(row.text)
        token_counts = Counter(
            i
            for word in made_up.tokenize_words(row.text)
            for i in tokenizer.encode(word)
        )
        total = max(token_counts.total(), 1)
        assert row.chars_per_token == pytest.approx(row.word_chars / total)
        n_byte_tokens = sum(n for i, n in token_counts.items() if tokenizer.is_byte(i))
        entropy = sum(n / total * math.log2(total / n) for n in token_counts.values())
        assert (row.byte_share, row.token_entropy) == pytest.approx(
            (n_byte_tokens / total, entropy)
        )


def test_bands_are_applied_per_script(spark, vocabularies):
    rng = random.Random(2)

    def generate_random_words(alphabet: str) -> str:
        return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(150))

    hangul = "".join(map(chr, range(0xAC00, 0xAD00)))
    # Both noisy texts are deliberately corrupted. Duplicates of the first also outnumber the prose documents.
    garbled_text = made_up.generate_prose(rng, 150).replace("e", "ɃɄ").replace("n", "Ɇ")
    symbol_text = generate_random_words("#*$%&|<>a")
    texts = [
        *(made_up.generate_prose(rng, rng.randint(60, 400)) for _ in range(40)),
        *(generate_random_words(hangul) for _ in range(25)),
        generate_random_words("αβγδεζ"),
        *[garbled_text] * 50,
        symbol_text,
    ]
    language = expr(
        "CASE doc_id % 20 WHEN 0 THEN NULL WHEN 1 THEN 'rare' ELSE lang END"
    )
    metrics_df = add_quality_metrics(
        made_up.documents(spark, texts).withColumn("lang", language), vocabularies
    )
    rows = sorted(Bands.fit(metrics_df).judge(metrics_df).collect())

    assert [row.script for row in rows[:66]] == [
        *["latin"] * 40,
        *["hangul"] * 25,
        "greek",
    ]
    assert [row.kept for row in rows] == [True] * 66 + [False] * 51
    assert rows[50].byte_share > rows[70].byte_share
    assert (
        "byte_share" in rows[70].out_of_band
        and "chars_per_token" in rows[-1].out_of_band
    )


@pytest.mark.parametrize("n_copies", [50, 1000])
def test_rejects_noisy_near_duplicates_regardless_of_count(
    spark, vocabularies, n_copies
):
    rng = random.Random(4)
    noisy_text = generate_noisy_text(rng, 150)
    texts = [made_up.generate_prose(rng, 300) for _ in range(100)]
    texts += [made_up.replace_random_words(rng, noisy_text, 2) for _ in range(n_copies)]
    keep_flags = collect_keep_flags(made_up.documents(spark, texts), vocabularies)
    assert keep_flags == [True] * 100 + [False] * n_copies


@pytest.mark.parametrize(
    "n_junk, source",
    [
        pytest.param(400, "IF(doc_id < 100, source, NULL)", id="one large source"),
        pytest.param(50, "IF(doc_id < 100, 'clean', source)", id="most of the sources"),
        pytest.param(50, "source", id="a third of every source"),
    ],
)
def test_noisy_sources_do_not_widen_bands(spark, vocabularies, n_junk, source):
    rng = random.Random(5)
    texts = [made_up.generate_prose(rng, 300) for _ in range(100)]
    texts += [generate_noisy_text(rng, 150) for _ in range(n_junk)]
    docs = made_up.documents(spark, texts).withColumn("source", expr(source))
    assert collect_keep_flags(docs, vocabularies) == [True] * 100 + [False] * n_junk


def test_band_width_is_capped(spark, vocabularies):
    rng = random.Random(6)
    docs = made_up.documents(
        spark, (made_up.generate_prose(rng, 300) for _ in range(41))
    ).drop("source")
    max_widths = {"chars_per_token": 0.6, "byte_share": 0.3, "token_entropy": 4.0}
    metric_exprs = {
        name: col("doc_id") * width / 10 for name, width in max_widths.items()
    }
    high_variance_df = add_quality_metrics(docs, vocabularies).withColumns(metric_exprs)
    bands = Bands.fit(high_variance_df, margins=dict.fromkeys(max_widths, (0, 0)))
    [row] = bands.table.filter("lang = 'en'").collect()
    assert {
        name: high - low for name, (low, high) in row.bands.items()
    } == pytest.approx(max_widths)


def test_narrow_iqr_sets_chars_per_token_lower_bound(spark, vocabularies):
    rng = random.Random(7)
    docs = made_up.documents(
        spark, (made_up.generate_prose(rng, 300) for _ in range(41))
    )
    low_variance_df = add_quality_metrics(docs, vocabularies).withColumn(
        "chars_per_token", 2 + col("doc_id") / 500
    )
    [row] = Bands.fit(low_variance_df).table.filter("lang = 'en'").collect()
    assert row.bands["chars_per_token"].low == pytest.approx(2.04 - 3 * (2.06 - 2.02))


def test_preserves_all_rows_and_extra_columns(spark, vocabularies):
    text = made_up.generate_prose(random.Random(3), 80)
    docs = made_up.documents(spark, [text, text, None], [None, 1, 1])
    metrics_df = add_quality_metrics(
        made_up.with_conflicting_columns(docs, "n_words", "script", "kept"),
        vocabularies,
    )
    rows = Bands.fit(metrics_df).judge(metrics_df).collect()
    assert Counter((row.n_words, row.kept) for row in rows) == {
        (80, True): 2,
        (0, False): 1,
    }
    made_up.assert_extra_columns_preserved(rows)


def test_long_text_without_whitespace_counts_as_one_word(spark, vocabularies):
    [row] = add_quality_metrics(
        made_up.documents(spark, ["x" * 1_200_000]), vocabularies
    ).collect()
    assert (row.n_words, row.word_chars, row.base_failed) == (1, 1_200_000, True)


def test_empty_input_returns_no_rows(spark, vocabularies):
    metrics_df = add_quality_metrics(made_up.documents(spark, []), vocabularies)
    assert Bands.fit(metrics_df).judge(metrics_df).collect() == []


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, corpus):
    rows_by_id = {
        row.doc_id: row for row in jobs.fertility_quality(spark, corpus).collect()
    }
    for doc in made_up.read_supplied_rows(corpus):
        row = rows_by_id[doc["doc_id"]]
        assert tuple(
            row[name] for name in METRIC_COLUMNS
        ) == brute_force_quality_metrics(doc["text"])
        assert not (row.kept and row.base_failed)
    confusion = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in made_up.read_supplied_rows(corpus, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, False] >= 4 * confusion[0, True]
