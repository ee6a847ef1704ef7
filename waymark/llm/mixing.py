"""Sample a corpus to match target token shares by source, language and topic, using raking.

These dimensions are correlated, so reweighting sources alone also shifts languages and topics.
Iterative proportional fitting (Deming and Stephan, 1940) scales each margin to its target in turn
until convergence. It operates on cells (observed combinations of values), not on documents.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waymark.functions.columns import hash_uniform
from waymark.llm.columns import document_key, let
from waymark.llm.joins import filter_documents_by_key, lookup_join
from waymark.sources.scratch import materialize

log = logging.getLogger(__name__)

CELLS_IN_MEMORY = 100_000
# Cap the scaling factors to prevent overflow when targets conflict.
_FACTOR_LIMIT = 1e12

RakingResult = tuple[DataFrame, float]


@dataclass(frozen=True)
class Margin:
    """A stratification dimension and the target token share for each of its values.

    ``weights`` need not sum to 1. Values missing from ``weights`` get zero weight, and values
    missing from the corpus are ignored. By default, a value's weight is its token count raised to
    ``exponent``: 1 preserves the natural distribution and 0 makes it uniform, subject to the
    tokens available for each value.
    """

    values: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in (self.weights or {}).values()):
            raise ValueError("weights must not be negative")


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration: named margins, the fraction of tokens to sample and an epoch limit."""

    margins: Mapping[str, Margin]
    token_share: float = 0.5
    max_epochs: float = 1.0
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 200


def sample_mixture(docs: DataFrame, n_tokens: Column, recipe: Recipe) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns one row per document: ``document`` (its key), ``doc_id``, its value for each margin,
    ``n_tokens``, ``rate`` (the expected number of copies, or a probability for a single epoch),
    ``n_copies``, ``kept``, and ``target_gap`` (the maximum relative error between the expected
    mixture and any target). A gap above the tolerance is logged, and means that the targets
    conflict or require more tokens than ``max_epochs`` allows.

    Sampling is deterministic because it hashes the document key. Null is treated as a regular
    category in every margin, documents with no tokens are sampled at their cell's rate, and
    duplicate rows count once. Columns not used by the recipe are ignored, and empty input returns
    no rows.
    """
    if not recipe.margins or recipe.token_share <= 0 or recipe.max_epochs <= 0:
        raise ValueError(
            "a recipe needs a margin, a positive token_share and positive max_epochs"
        )
    # Wrap each value in a struct to make the join keys null-safe.
    margin_cols = [
        struct(margin.values.cast("string").alias("value")).alias(f"in_{name}")
        for name, margin in recipe.margins.items()
    ]
    keys = [f"in_{name}" for name in recipe.margins]
    token_count = greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens")
    doc_stats = materialize(
        docs.select(
            document_key().alias("document"),
            struct(*margin_cols, token_count).alias("about"),
        )
        .groupBy("document")
        .agg(F.min("about").alias("about"))
        .select("document", "about.*")
    )
    cells = materialize(doc_stats.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")))
    rates, target_gap = rake(_with_targets(cells, recipe), keys, recipe)
    if target_gap > recipe.tolerance:
        log.warning("the mixture misses a target by %.2f%%", 100 * target_gap)

    uniform_draw = hash_uniform(lit(recipe.seed), col("document"))
    n_copies = floor(col("rate") + uniform_draw)
    return lookup_join(doc_stats, rates, keys, "document").select(
        "document",
        "document.doc_id",
        *[col(key)["value"].alias(name) for key, name in zip(keys, recipe.margins)],
        "n_tokens",
        "rate",
        n_copies.alias("n_copies"),
        (n_copies > 0).alias("kept"),
        lit(target_gap).alias("target_gap"),
    )


def mix_documents(docs: DataFrame, n_tokens: Column, recipe: Recipe) -> DataFrame:
    """Return the sampled rows with all their columns. Requires ``max_epochs <= 1``."""
    if recipe.max_epochs > 1:
        raise ValueError("use sample_mixture and its n_copies for more than one epoch")
    return filter_documents_by_key(
        docs, sample_mixture(docs, n_tokens, recipe).where("kept")
    )


def keyword_topic(text: Column, n_topics: int = 8, min_letters: int = 6) -> Column:
    """Assign a coarse topic to unlabeled text by hash-bucketing its most frequent long word.

    Texts with the same keyword share a topic. Returns null if the text has no long word.
    """

    def find_mode(sorted_hashes: Column) -> Column:
        def get_longest_run_value(run_ends: Column) -> Column:
            def build_run(end: Column, i: Column) -> Column:
                length = end - coalesce(get(run_ends, i - 1), lit(-1))
                return struct(length.alias("length"), sorted_hashes[end].alias("word"))

            return array_max(transform(run_ends, build_run))["word"]

        def get_index_if_run_end(word_hash: Column, i: Column) -> Column:
            return when(~word_hash.eqNullSafe(get(sorted_hashes, i + 1)), i)

        return let(
            array_compact(transform(sorted_hashes, get_index_if_run_end)),
            get_longest_run_value,
        )

    long_words = regexp_extract_all(text, lit(rf"\p{{L}}{{{min_letters},}}+"), 0)
    hashes = sort_array(transform(long_words, lambda word: xxhash64(lower(word))))
    return concat(lit("topic-"), pmod(let(hashes, find_mode), lit(n_topics)))


def _with_targets(cells: DataFrame, recipe: Recipe) -> DataFrame:
    """Add one column per margin with the total target token count for the cell's value."""
    cells_with_targets = cells.withColumn("cell", xxhash64(*cells.columns))
    for name, margin in recipe.margins.items():
        key = f"in_{name}"
        totals = materialize(cells.groupBy(key).agg(F.sum("tokens").alias("tokens")))
        target = _target(totals, col(key)["value"], margin, recipe)
        targets = totals.select(key, target.alias(f"{key}_target"))
        cells_with_targets = lookup_join(cells_with_targets, targets, [key], "cell")
    return materialize(cells_with_targets)


def _target(totals: DataFrame, value: Column, margin: Margin, recipe: Recipe) -> Column:
    """Allocate the token budget by weight, redistributing any excess over a value's capacity."""
    if margin.weights is None:
        weight = F.pow("tokens", margin.exponent)
        capacity = recipe.max_epochs * col("tokens")
    else:
        weights = lit([0.0, *map(float, margin.weights.values())])
        categories = lit([[name] for name in margin.weights]).cast(
            "array<array<string>>"
        )
        weight = weights[array_position(categories, array(value))]
        capacity = lit(math.inf)
    weight = when(col("tokens") > 0, weight).otherwise(0.0)

    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > capacity
        remaining = F.sum(
            recipe.token_share * col("tokens") - when(is_capped, capacity).otherwise(0)
        )
        next_scale, n_capped = totals.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight))), count_if(is_capped)
        ).first()
        if next_scale is None or n_capped <= prev_n_capped:
            return least(weight * scale, capacity)
        scale, prev_n_capped = next_scale, n_capped


def rake(cells: DataFrame, keys: Sequence[str], recipe: Recipe) -> RakingResult:
    """Return each cell's sampling ``rate`` and the maximum relative error against the targets.

    ``cells`` must have a ``cell`` hash, ``tokens`` and a ``KEY_target`` column for each key. Each
    rate is the product of one factor per margin, capped at ``max_epochs``. Small cell tables are
    collected and fitted on the driver; larger ones run the same iterations as aggregations and joins.
    """
    rake_fn = _rake_in_memory if cells.count() <= CELLS_IN_MEMORY else _rake_in_spark
    return rake_fn(cells, keys, recipe)


def _rake_in_memory(
    cells: DataFrame, keys: Sequence[str], recipe: Recipe
) -> RakingResult:
    table = cells.toArrow().sort_by("cell")
    pdf = table.flatten().to_pandas()
    tokens, factor = pdf["tokens"].to_numpy(), np.ones(len(pdf))
    codes = {
        key: pdf[f"{key}.value"].factorize(use_na_sentinel=False)[0] for key in keys
    }
    targets = {key: pdf[f"{key}_target"].to_numpy() for key in keys}

    def compute_rates() -> np.ndarray:
        return np.minimum(recipe.token_share * factor, recipe.max_epochs)

    def compute_marginals(key: str) -> np.ndarray:
        return np.bincount(codes[key], tokens * compute_rates())[codes[key]]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.ones(len(pdf)), where=denominator > 0
        )

    for _ in range(recipe.max_sweeps):
        prev_rates = compute_rates()
        for key in keys:
            factor = np.minimum(
                factor * safe_divide(targets[key], compute_marginals(key)),
                _FACTOR_LIMIT,
            )
        if np.abs(compute_rates() - prev_rates).max(
            initial=0
        ) <= _convergence_threshold(recipe):
            break
    gap = max(
        np.abs(1 - safe_divide(compute_marginals(key), targets[key])).max(initial=0)
        for key in keys
    )
    result = table.select(keys).append_column("rate", pa.array(compute_rates()))
    return cells.sparkSession.createDataFrame(result), float(gap)


def _rake_in_spark(
    cells: DataFrame, keys: Sequence[str], recipe: Recipe
) -> RakingResult:
    rate = least(recipe.token_share * col("factor"), lit(recipe.max_epochs))

    def with_marginals(cells: DataFrame, key: str) -> DataFrame:
        marginals = cells.groupBy(key).agg(F.sum(col("tokens") * rate).alias("reached"))
        return lookup_join(cells.drop("reached"), materialize(marginals), [key], "cell")

    def safe_divide(numerator: str, denominator: str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(1.0))

    def get_max_abs(cells: DataFrame, difference: Column) -> float:
        return cells.agg(F.max(F.abs(difference))).first()[0] or 0.0

    cells = cells.withColumn("factor", lit(1.0))
    for _ in range(recipe.max_sweeps):
        cells = cells.withColumn("before", rate)
        for key in keys:
            scaled_factor = col("factor") * safe_divide(f"{key}_target", "reached")
            factor = least(scaled_factor, lit(_FACTOR_LIMIT))
            cells = materialize(with_marginals(cells, key).withColumn("factor", factor))
        if get_max_abs(cells, rate - col("before")) <= _convergence_threshold(recipe):
            break
    gaps = (
        get_max_abs(with_marginals(cells, k), 1 - safe_divide("reached", f"{k}_target"))
        for k in keys
    )
    return cells.select(*keys, rate.alias("rate")), max(gaps)


def _convergence_threshold(recipe: Recipe) -> float:
    """Return the per-iteration rate change at or below which raking is considered converged."""
    return recipe.tolerance * recipe.token_share / 100
