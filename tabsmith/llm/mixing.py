"""Mix sources to target weights, with a cap on the number of epochs per source.

The budget is allocated to sources in proportion to their weights. A source that would exceed
``max_epochs`` is capped, and the excess is redistributed by weight until none exceeds the cap. A
source at 1.4 epochs contributes every document once, plus a seeded sample of 40% of its size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, when

from tabsmith.functions import sql
from tabsmith.functions.draws import random_bits
from tabsmith.llm.corpus import materialize_and_clean_shuffle, unnest_row, nest_row
from tabsmith.operators.skew import lookup_join
from tabsmith.operators.splitting import DEFAULT_SEED

# The cutoff search groups sampling keys by this many leading bits before comparing full keys.
_CELL_BITS = 12


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum ``size`` per source as ``source, source_size``. Null counts as a separate source."""
    return docs.groupBy("source").agg(F.sum(_size_or_zero()).alias("source_size"))


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to a table with ``source_size`` and ``weight``.

    The targets sum to the budget, unless all weighted sources reach ``max_epochs`` first. Each
    iteration is a single aggregation, so this scales to any number of sources.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        totals = F.sum(when(is_capped, cap).otherwise(0)), F.sum(
            when(~is_capped, weight)
        )
        capped_size, uncapped_weight = sources.agg(*totals).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - capped_size) / uncapped_weight) <= scale
        ):
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many times each document is included.

    ``sources`` has ``source, source_size, weight, target, epochs, cutoff, filler``. Each document
    appears ``epochs`` times, and once more if its sampling key is ``filler`` or at most ``cutoff``.
    """

    sources: DataFrame
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float,
        max_epochs: float,
        seed: int = DEFAULT_SEED,
    ) -> "Mixture":
        """Fit a plan for ``doc_id, source, size`` rows, given one ``weight`` per ``source``.

        Each source's output is within half a document of its target. Null sizes count as 0. Sources
        without a positive weight or size contribute nothing. Rows with the same ``doc_id``,
        including null, are sampled together. ``docs`` is read four times, so persist computed sizes.
        """
        weighted = lookup_join(
            compute_source_sizes(docs),
            weights.select("source", "weight"),
            ["source"],
            True,
        )
        weighted = materialize_and_clean_shuffle(
            weighted.withColumn("weight", expr("greatest(nanvl(weight, 0), 0)"))
        )
        sources = (
            allocate_budget(weighted, budget, max_epochs)
            .selectExpr(
                "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
            )
            .selectExpr("*", "target - epochs * source_size AS wanted")
        )
        keyed_docs = docs.select(
            "source", _size_or_zero().alias("size"), _sampling_key(seed).alias("draw")
        )
        cutoffs = _compute_sampling_cutoffs(
            keyed_docs, sources.select("source", "wanted").filter("wanted > 0")
        )
        return cls(
            materialize_and_clean_shuffle(
                lookup_join(sources.drop("wanted"), cutoffs, ["source"], True)
            ),
            seed,
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, the source's ``target``, and each row's number of ``copies``."""
        rows = nest_row(docs, source=col("source"), draw=_sampling_key(self.seed))
        copies_expr = (
            "coalesce(epochs, 0) + IF(draw <= cutoff OR draw = filler, 1, 0) AS copies"
        )
        planned = lookup_join(
            rows, self.sources, ["source"], match_nulls=True
        ).selectExpr("*", copies_expr)
        return unnest_row(planned, ["source_size", "target", "copies"])

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row repeated as many times as the plan specifies."""
        rows = self.with_copies(
            nest_row(docs, doc_id=col("doc_id"), source=col("source"))
        )
        return unnest_row(
            rows.filter("copies > 0").selectExpr("row", "explode(sequence(1, copies))")
        )


def _compute_sampling_cutoffs(
    keyed_docs: DataFrame, sample_sizes: DataFrame
) -> DataFrame:
    """Find each source's sampling key ``cutoff`` and the ``filler`` that best covers the shortfall.

    To avoid sorting a whole source, keys are grouped into cells by their leading bits. Cumulative
    sizes identify the cell containing the cutoff, and only that cell's documents are sorted.
    """
    keyed_docs = keyed_docs.selectExpr(
        "*", f"shiftright(draw, {64 - _CELL_BITS}) AS cell"
    )

    def compute_running_totals(
        df: DataFrame, order_col: str, *extra_cols: str
    ) -> DataFrame:
        totals = df.groupBy("source", order_col, *extra_cols).agg(
            F.sum("size").alias("size")
        )
        preceding_size = (
            f"sum(size) OVER (PARTITION BY source ORDER BY {order_col}) - size"
        )
        return totals.selectExpr("*", f"{preceding_size} AS before")

    def join_null_safe(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        right = right.withColumnsRenamed({key: f"its_{key}" for key in keys})
        return left.join(
            right, expr(" AND ".join(f"{key} <=> its_{key}" for key in keys))
        )

    cutoff_cells = materialize_and_clean_shuffle(
        join_null_safe(
            compute_running_totals(keyed_docs, "cell"), sample_sizes, "source"
        )
        .filter("before < wanted AND wanted <= before + size")
        .selectExpr("source", "cell", "wanted - before AS wanted")
    )
    cell_start = f"shiftleft(min(cell), {64 - _CELL_BITS})"
    within_target = "FILTER (WHERE before + size <= wanted)"
    cutoff = f"coalesce(max(draw) {within_target}, try_subtract({cell_start}, 1))"
    cutoffs = materialize_and_clean_shuffle(
        compute_running_totals(
            join_null_safe(keyed_docs, cutoff_cells, "source", "cell"),
            "draw",
            "cell",
            "wanted",
        )
        .groupBy("source")
        .agg(
            *sql.aliased_columns(
                cutoff=cutoff,
                gap=f"max(wanted) - coalesce(sum(size) {within_target}, 0)",
            )
        )
    )
    reduces_gap = (
        "FILTER (WHERE (cutoff IS NULL OR draw > cutoff) AND abs(size - gap) < gap)"
    )
    sizes_by_key = keyed_docs.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    return (
        lookup_join(sizes_by_key, cutoffs, ["source"], match_nulls=True)
        .groupBy("source", "cutoff")
        .agg(
            *sql.aliased_columns(
                filler=f"(min(struct(abs(size - gap), draw)) {reduces_gap}).draw"
            )
        )
    )


def _size_or_zero() -> Column:
    return coalesce(col("size").cast("bigint"), lit(0))


def _sampling_key(seed: int) -> Column:
    return random_bits(seed, "mix", "doc_id")
