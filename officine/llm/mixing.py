"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Each document's copy count has a binomial prior between 0 and a cap. The mix minimises the KL divergence from that
prior, subject to each source's expected word count meeting its target. The solution tilts the prior by
exp(tilt * sampled words), with one `tilt` per source, so a document's sampling rate is

    cap * sigmoid(tilt * size + prior log-odds).

The tilts minimise the convex dual, whose gradient is the expected word count minus the target. The rates of long
documents change most, since that affects the fewest documents. All per-source state stays in a table, so any
number of sources is supported.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from officine.llm.columns import deterministic_uniform, unpack_row, word_count
from officine.operators.joins import broadcast_if_small, lookup_join
from officine.operators.numbering import number_rows
from officine.sources.scratch import ScratchTable, materialise

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
# A sampling key (`ticket`) has two radix digits of this many bits, which caps window partitions at 2^DIGIT_BITS rows.
DIGIT_BITS = 16

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` (expected copies), integer `copies` and `taken` (sampled words).

    Document size is the word count of `text` unless `size` is given. The budget, `share` of all words, is allocated
    to sources by `weights`: either a mapping, where missing sources have weight 0, or a sequence cycled over the
    sources in code point order with nulls last. Each target is capped at `max_copies` times the source size, and the
    excess is redistributed to the other sources. A source's sampled word count is within half a document or
    `TOLERANCE` of its target, whichever is larger.

    Null is treated as a regular source. Null and empty texts have size 0 and get one copy if their source is sampled
    at all. Long texts are never split. Rows with the same id, source and size, such as duplicates, are rounded
    together as one document, and null is a valid id. Results are deterministic. Empty input gives empty output, and
    other columns are preserved unless an output column replaces them.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 1:
        raise ValueError(
            "give at least one weight and one copy, and no negative weight or share"
        )
    sized_docs = docs.select(
        struct("*").alias("row"),
        col(source).alias("source"),
        greatest(
            word_count("text") if size is None else size.cast("long"), lit(0)
        ).alias("size"),
        deterministic_uniform(seed, doc_id).alias("draw"),
    )
    sizes = ScratchTable(sized_docs.drop("row"), "sizes")
    histogram = ScratchTable(
        sizes.rows.groupBy("source", "size").agg(F.sum("size").alias("words")),
        "histogram",
    )
    plan = _MixPlan(_assign_source_weights(histogram.rows, weights), share, max_copies)
    plan.balance(histogram.rows)
    plan.choose_cutoffs(sizes.rows)
    histogram.drop()
    sizes.drop()
    mixed = (
        plan.with_tickets(sized_docs)
        .withColumn("copies", expr("int(floor(rate)) + if(ticket < cutoff, 1, 0)"))
        .withColumn("taken", expr("copies * size"))
    )
    return unpack_row(mixed, "size", "source_size", "target", "rate", "copies", "taken")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy_no`."""
    copy_numbers = explode(when(col("copies") > 0, sequence(lit(1), "copies")))
    return unpack_row(
        mixed.select(struct("*").alias("row"), copy_numbers.alias("copy_no")), "copy_no"
    )


def _assign_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    sources = materialise(
        histogram.groupBy("source").agg(F.sum("words").alias("source_size")), "sources"
    )
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = number_rows(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"], "place"
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", "source_size", weight.alias("weight"))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_copies: int
) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to the budget."""
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    previous_n_capped = None
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        previous_n_capped = n_capped


class _MixPlan:
    """Per-source table of sampling parameters, refined until it determines every document's copy count."""

    def __init__(self, sources: DataFrame, share: float, max_copies: int):
        self._max_copies = max_copies
        self._n_sources, total_words = sources.agg(
            count("*"), F.sum("source_size")
        ).first()
        words_per_weight = _solve_words_per_weight(
            sources, share * (total_words or 0), max_copies
        )
        target = least(
            col("weight") * words_per_weight, col("source_size") * max_copies
        ).alias("target")
        initial_state = ["0D AS tilt", "double('-inf') AS low", "double('inf') AS high"]
        self._table = ScratchTable(
            sources.select("source", "source_size", target).selectExpr(
                "*", *initial_state
            ),
            "mix",
        )

    def with_rates(self, df: DataFrame) -> DataFrame:
        cap = self._max_copies
        log_odds = col("tilt") * col("size") - math.log(max(cap - 1, 1))
        rate = (
            when(col("target") == 0, 0.0)
            .when(col("size") == 0, 1.0)
            .when(col("target") >= col("source_size") * cap, float(cap))
            .otherwise(cap / (1 + exp(-log_odds)))
        )
        plan_df = broadcast_if_small(self._table.rows, self._n_sources)
        return lookup_join(
            df, plan_df, ["source"], "inner", null_is_a_key=True
        ).withColumn("rate", rate)

    def balance(self, histogram: DataFrame) -> None:
        """Solve the dual with Newton's method. A single aggregation computes the gradient and the diagonal Hessian.

        Falls back to bisection when a step would leave the bracket formed by the previous tilts.
        """
        for _ in range(MAX_NEWTON_STEPS):
            moments = (
                self.with_rates(histogram)
                .groupBy("source", "source_size", "target", "tilt", "low", "high")
                .agg(
                    expr("sum(words * rate) - target AS gradient"),
                    expr(
                        f"sum(words * rate * size * (1 - rate / {self._max_copies})) AS hessian"
                    ),
                    expr("target - sum(words * floor(rate)) AS quota"),
                )
            )
            bracketed = moments.withColumns(
                {
                    "settled": F.abs("gradient") <= TOLERANCE * col("target"),
                    "low": expr("if(gradient < 0, tilt, low)"),
                    "high": expr("if(gradient > 0, tilt, high)"),
                    # Round to single precision to mask differences caused by summation order.
                    "step": expr("double(float(tilt - try_divide(gradient, hessian)))"),
                }
            )
            next_tilt = "CASE WHEN settled THEN tilt WHEN low < step AND step < high THEN step ELSE (low + high) / 2 END"
            self._table.replace(
                bracketed.withColumn("tilt", expr(next_tilt)).drop(
                    "gradient", "hessian", "step"
                )
            )
            if self._table.rows.filter("NOT settled").isEmpty():
                return
        raise RuntimeError(f"the mix did not settle in {MAX_NEWTON_STEPS} steps")

    def with_tickets(self, df: DataFrame) -> DataFrame:
        """Add `ticket`, the sampling key that ranks documents for rounding up. It is null for integer rates.

        Uses Pareto sampling (Rosén, 1997): the probability of rounding up is roughly the rate's fractional part.
        """
        fraction = col("rate") - floor("rate")
        down_weight = col("draw") * (1 - fraction)
        up_weight = (1 - col("draw")) * fraction
        sampling_key = floor(
            down_weight / (down_weight + up_weight) * (4**DIGIT_BITS - 1)
        )
        return self.with_rates(df).withColumn(
            "ticket", when(fraction > 0, sampling_key)
        )

    def choose_cutoffs(self, sizes: DataFrame) -> None:
        """Use radix selection to find the sampling key below which rounding up best fills each source's word `quota`."""
        self._table.replace(self._table.rows.withColumn("cutoff", lit(0).cast("long")))
        bucket_window = Window.partitionBy("source").orderBy("band")
        for shift, allowed_overshoot in ((DIGIT_BITS, 0.0), (0, 0.5)):
            buckets = (
                self.with_tickets(sizes)
                .filter(
                    (col("ticket") - col("cutoff")).between(
                        0, (1 << shift + DIGIT_BITS) - 1
                    )
                )
                .groupBy("source", "quota", shiftright("ticket", shift).alias("band"))
                .agg(F.sum("size").alias("words"))
                .withColumn(
                    "fits",
                    F.sum("words").over(bucket_window)
                    - allowed_overshoot * col("words")
                    <= col("quota"),
                )
            )
            cutoff_updates = buckets.groupBy("source").agg(
                expr("sum(words) FILTER (WHERE fits) AS used"),
                expr(
                    f"shiftleft(coalesce(min(band) FILTER (WHERE NOT fits), max(band) + 1), {shift}) AS reached"
                ),
            )
            updated_plan = lookup_join(
                self._table.rows, cutoff_updates, ["source"], null_is_a_key=True
            ).withColumns(
                {
                    "quota": expr("quota - coalesce(used, 0)"),
                    "cutoff": coalesce("reached", "cutoff"),
                }
            )
            self._table.replace(updated_plan.drop("used", "reached"))
