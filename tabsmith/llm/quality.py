"""Quality filters based on simple counts and tokenization metrics from public vocabularies.

A vocabulary trained on ordinary prose encodes such prose in few tokens. Symbol-heavy text and
mojibake need many tokens per character or trigger byte fallback, and uninformative text has low
token entropy. Typical values vary widely between languages and scripts, so the accepted ranges
(bands) are fitted for each from the corpus itself.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabsmith.functions import sql
from tabsmith.llm.corpus import materialize_and_clean_shuffle, unnest_row, nest_row
from tabsmith.llm.minhash import MinHash
from tabsmith.llm.vocabulary import Encoder, Vocabulary
from tabsmith.llm.words import (
    NumberedWords,
    Texts,
    mix64,
    group_indices,
    positions_in_group,
    segment_sums,
    window_hashes,
)
from tabsmith.llm.workers import ColumnBatch, with_computed_columns
from tabsmith.operators.skew import lookup_join

# Per metric, the distance below and above the median that is always accepted; None is unbounded.
MARGINS = MappingProxyType(
    {
        # Low-quality text scores just below prose, so the lower margin only covers near-zero spread.
        "chars_per_token": (0.05, 1.0),
        "byte_share": (None, 0.05),
        "token_entropy": (1.2, None),
    }
)
# Per metric, the maximum distance from the median to a fitted fence, however varied the texts.
MAX_FENCE_DISTANCE = MappingProxyType(
    {"chars_per_token": 0.3, "byte_share": 0.15, "token_entropy": 2.0}
)

_DEDUP_MINHASH = MinHash(shingle_words=3, bands=4, rows=2)
_SYMBOLS = b"#*$%&|<>"
# The UTF-8 lead bytes of each script's letters, as inclusive ranges.
_SCRIPT_BYTE_RANGES = {
    "none": [],
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "armenian": [(0xD4, 0xD6)],
    "hebrew": [(0xD7, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "brahmic": [(0xE0, 0xE0)],
    "other": [(0xDC, 0xDF), (0xE1, 0xE1)],
    "han_or_kana": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, chars_per_token double, byte_share double, token_entropy double,
    copy_keys array<bigint>"""
# Values are rounded to this many decimals before computing quartiles.
_DECIMALS = 3
# The full weight of one text. Integer weights keep sums independent of summation order.
_WEIGHT_SCALE = 1 << 24


def add_quality_metrics(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics computed over each row's full text, without a shuffle.

    - ``n_words``, ``word_chars``: the number of words and the total code points in them.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a repeated trigram.
    - ``script``: the script with the most letters.
    - ``chars_per_token``, ``byte_share`` (the fraction of byte-fallback tokens), and
      ``token_entropy`` in bits: averaged over the vocabularies, with each word encoded separately.
    - ``copy_keys``: MinHash bucket keys. Near-duplicates very likely share at least one.
    - ``base_failed``: whether the text has too few words or too many repeated words.

    A null or blank text has 0 for every count and metric, and fails the base rules.
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    metrics_df = with_computed_columns(
        docs, partial(_compute_text_metrics, vocabularies), _METRICS_SCHEMA, "text"
    )
    failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return metrics_df.withColumn("base_failed", expr(failed_expr))


@dataclass(frozen=True)
class Bands:
    """Accepted metric ranges, stored as a ``table`` of ``script, lang, bands``.

    ``bands`` maps each metric to its ``low`` and ``high`` bounds. A row with a null ``lang``
    applies to the whole script.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls,
        metrics_df: DataFrame,
        iqr_multiplier: float = 3.0,
        margins: Mapping[str, tuple[float | None, float | None]] = MARGINS,
        min_texts: int = 20,
        max_fence_distance: Mapping[str, float] = MAX_FENCE_DISTANCE,
    ) -> "Bands":
        """Fit bands of median +/- ``iqr_multiplier`` IQRs, capped at ``max_fence_distance``.

        The margin is used instead where it is wider. All rows that pass the base rules are
        included, with safeguards to stop large volumes of low-quality text from skewing the bands:

        - Duplicates and near-duplicates count once.
        - A quartile more than twice as far from the median as the other is treated as skewed by
          low-quality text. Quartiles are then recomputed within a band based on the narrower side.
        - If there is a ``source`` column, the fit runs with and without balancing source sizes.
          The fit with the higher median is used, or the lower if the metric has no lower bound.

        Groups smaller than ``min_texts`` get no band. Script-level bands are twice as wide because
        they must also cover underrepresented languages.
        """
        texts = materialize_and_clean_shuffle(
            _deduplicate_valid_docs(metrics_df, list(margins))
        )
        stack_args = ", ".join(
            f"'{name}', round({name}, {_DECIMALS}), "
            + ", ".join(map(sql.number, (below, above, max_fence_distance[name])))
            for name, (below, above) in margins.items()
        )
        stack_expr = f"stack({len(margins)}, {stack_args}) AS (measure, value, below, above, max_reach)"
        group_cols = (
            "script",
            "lang",
            "measure",
            "below",
            "above",
            "max_reach",
            "evened",
        )

        def build_band_expr(spread: str) -> str:
            distance = f"least({sql.number(iqr_multiplier)} * ({spread}), max_reach)"
            return f"""named_struct(
                'low', q2 - IF(below < {distance}, {distance}, below) * IF(lang IS NULL, 2, 1),
                'high', q2 + IF(above < {distance}, {distance}, above) * IF(lang IS NULL, 2, 1))"""

        texts = texts.withColumn(
            "lang", expr("explode(array_distinct(array(lang, NULL)))")
        )
        weighted = (
            texts.selectExpr("struct(script, lang, source) AS origin", stack_expr)
            .groupBy("origin", "measure", "value", "below", "above", "max_reach")
            .agg(*sql.aliased_columns(n="count(*)"))
            .join(_compute_source_weights(texts, min_texts), "origin")
            .groupBy(*group_cols, "value")
            .agg(*sql.aliased_columns(weight="sum(n * weight)"))
        )
        min_quartile_gap = "least(q2 - q1, q3 - q2)"
        is_skewed = f"greatest(q2 - q1, q3 - q2) > 2 * {min_quartile_gap}"
        inliers = (
            _with_quartiles(weighted, group_cols)
            .withColumn("band", expr(build_band_expr(f"2 * {min_quartile_gap}")))
            .filter(
                f"({is_skewed} AND (value < band.low OR value > band.high)) IS NOT TRUE"
            )
        )
        best_band = f"max_by({build_band_expr('q3 - q1')}, struct(IF(below IS NULL, -q2, q2), evened))"
        table = (
            _with_quartiles(inliers, group_cols)
            .groupBy("script", "lang", "measure")
            .agg(*sql.aliased_columns(band=best_band))
            .groupBy("script", "lang")
            .agg(
                *sql.aliased_columns(
                    bands="map_from_entries(collect_list(struct(measure, band)))"
                )
            )
        )
        return cls(materialize_and_clean_shuffle(table))

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add ``out_of_band``, listing the metrics outside their bounds, and the ``kept`` flag.

        Each row is checked against the bands for its language and script, falling back to the
        script-level bands. If neither exists, only the base rules apply.
        """
        rows = nest_row(metrics_df, script=col("script"), lang=col("lang"))
        script_bands = self.table.filter("lang IS NULL").selectExpr(
            "script", "bands AS script_bands"
        )
        rows = lookup_join(
            lookup_join(rows, self.table, ["script", "lang"], True),
            script_bands,
            ["script"],
        )
        violation_exprs = (
            f"IF(row.{m} < bands['{m}'].low OR row.{m} > bands['{m}'].high, '{m}', NULL)"
            for m in MARGINS
        )
        flagged = (
            rows.selectExpr("row", "coalesce(bands, script_bands) AS bands")
            .selectExpr(
                "row", f"array_compact({sql.array(violation_exprs)}) AS out_of_band"
            )
            .selectExpr("*", "NOT row.base_failed AND size(out_of_band) = 0 AS kept")
        )
        return unnest_row(flagged, ["out_of_band", "kept"])


def _deduplicate_valid_docs(
    metrics_df: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group of duplicates and near-duplicates that pass the base rules."""
    source_expr = "source" if "source" in metrics_df.columns else "'' AS source"
    text_struct = f"struct(copy_keys, {', '.join(metric_cols)}, {source_expr}) AS text"
    texts = metrics_df.filter("NOT base_failed").selectExpr(
        "script", "lang", text_struct
    )
    # Deduplicate on each key in turn: an edit may change some keys, but rarely all of them.
    for key_index in range(_DEDUP_MINHASH.bands):
        by_key = texts.groupBy("script", "lang", col("text.copy_keys")[key_index])
        texts = by_key.agg(*sql.aliased_columns(text="min(text)"))
    by_metrics = texts.select("script", "lang", "text.*").groupBy(
        "script", "lang", *metric_cols
    )
    return by_metrics.agg(*sql.aliased_columns(source="min(source)"))


def _compute_source_weights(texts: DataFrame, min_texts: int) -> DataFrame:
    """Compute the per-text ``weight`` for each ``origin``, in groups of at least ``min_texts``.

    In ``evened`` rows, a source's effective size is capped at the median source size or
    ``min_texts``, whichever is greater.
    """
    window = "OVER (PARTITION BY script, lang)"
    balanced_weight = (
        f"ceil({_WEIGHT_SCALE} * least(1, greatest(usual, {min_texts}) / size))"
    )
    return (
        texts.groupBy("script", "lang", "source")
        .agg(*sql.aliased_columns(size="count(*)"))
        .selectExpr(
            "*", f"sum(size) {window} AS total", f"median(size) {window} AS usual"
        )
        .filter(f"total >= {min_texts}")
        .selectExpr(
            "script",
            "lang",
            "struct(script, lang, source) AS origin",
            f"stack(2, false, {_WEIGHT_SCALE}L, true, {balanced_weight}) AS (evened, weight)",
        )
    )


def _with_quartiles(weighted: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each ``value`` and ``weight`` with its group's weighted quartiles ``q1, q2, q3``."""
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    cumulative_weight = f"sum(weight) OVER ({partition_by} ORDER BY value) AS through"
    total_weight = f"sum(weight) OVER ({partition_by}) AS total"
    quartiles = (
        f"min(IF(4 * through >= {q} * total, value, NULL)) OVER ({partition_by}) AS q{q}"
        for q in (1, 2, 3)
    )
    running_totals = weighted.selectExpr(
        *group_cols, "value", "weight", cumulative_weight, total_weight
    )
    return running_totals.selectExpr("*", *quartiles)


def _compute_text_metrics(
    vocabularies: Sequence[Vocabulary], texts: pa.Array
) -> ColumnBatch:
    view = Texts.of(texts)
    words = view.numbered(view.in_word())
    starts, ends, bounds = words.spans
    text_byte_keys = group_indices(np.diff(view.offsets)) << 8 | view.data
    byte_counts = np.bincount(text_byte_keys, minlength=len(view) << 8).reshape(-1, 256)
    word_chars = segment_sums(ends - starts, bounds) - byte_counts[:, 0x80:0xC0].sum(
        axis=1
    )
    tokenizer_metrics = [
        _compute_tokenizer_metrics(vocabulary.encoder, words, word_chars)
        for vocabulary in vocabularies
    ]
    dedup_keys = _DEDUP_MINHASH.buckets(_DEDUP_MINHASH.shingle_sets(texts))
    return {
        "n_words": words.spans.counts,
        "word_chars": word_chars,
        "n_symbols": byte_counts[:, list(_SYMBOLS)].sum(axis=1),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_scripts(byte_counts),
        **dict(zip(MARGINS, np.mean(tokenizer_metrics, axis=0))),
        "copy_keys": dedup_keys.view(np.int64).tolist(),
    }


def _compute_tokenizer_metrics(
    encoder: Encoder, words: NumberedWords, word_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute characters per token, the byte-token fraction, and token entropy for each text."""
    ids, bounds = encoder.encode_words(words)
    n_tokens = np.maximum(np.diff(bounds), 1)
    text_token_keys, token_counts = np.unique(
        group_indices(np.diff(bounds)) * encoder.size + ids, return_counts=True
    )
    text_idx = text_token_keys // encoder.size
    probs = token_counts / n_tokens[text_idx]
    entropy = np.bincount(text_idx, probs * np.log2(1 / probs), len(n_tokens))
    return [
        word_chars / n_tokens,
        segment_sums(encoder.is_byte[ids], bounds) / n_tokens,
        entropy,
    ]


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: NumberedWords) -> np.ndarray:
    counts = words.spans.counts
    bounds = words.spans.bounds
    text_word_hashes = mix64(
        (group_indices(counts) << 32 | words.codes + 1).view(np.uint64)
    )
    trigram_starts = positions_in_group(np.maximum(counts - 2, 0), bounds[:-1])
    trigrams = window_hashes(text_word_hashes, trigram_starts, 3)
    _, inverse, trigram_counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_word_hashes), bool)
    is_repeated[trigram_starts[trigram_counts[inverse] > 1, None] + np.arange(3)] = True
    return segment_sums(is_repeated, bounds)


def _detect_dominant_scripts(byte_counts: np.ndarray) -> list[str]:
    letter_counts = np.zeros((len(_SCRIPT_BYTE_RANGES), len(byte_counts)), np.int64)
    for total, ranges in zip(letter_counts, _SCRIPT_BYTE_RANGES.values()):
        for low, high in ranges:
            total += byte_counts[:, low : high + 1].sum(axis=1)
    return np.array(list(_SCRIPT_BYTE_RANGES))[letter_counts.argmax(axis=0)].tolist()
