"""Quality rules that compare each document with reference distributions for its language.

Prose in a given language has a stable distribution of letters, spaces and punctuation, and stable
function word frequencies. Menus, keyword lists, all-caps text and symbol spam do not. Both
histograms are compared with the language's reference using Jensen-Shannon distance, which ranges
from 0 (identical) to 1.

Only built-in functions are used, and no text is shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    find_in_set,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from waymark.llm.columns import let, with_columns_evaluated_once, split_on_whitespace
from waymark.llm.joins import lookup_join
from waymark.sources.scratch import materialize

# Each character is assigned to the first matching class, or to a final catch-all class.
# Capitals and digits share a class because prose without names may have numbers, and vice versa.
CHARACTER_CLASSES = {
    "letter": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": r"\s",
    "capital_or_digit": r"[\p{L}\p{N}]",
    "symbol": r"[#*$%&|<>]",
    "punctuation": r"\p{P}",
}
_CLASS_NAMES = list(CHARACTER_CLASSES)
REPEAT_WINDOW = 5
LENGTH_BANDS = 9
_SHARE_STEPS = 2000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the minimum sample sizes required to compare histograms."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.15
    max_word_distance: float = 0.2
    # Short texts deviate by chance, so thresholds widen by this multiple of the sampling noise.
    noise_allowance: float = 1.5
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50
    min_reference_documents: int = 10
    # The common words of a language are its most frequent short words.
    n_common_words: int = 16
    common_word_length: int = 6


DEFAULT_RULES = QualityRules()


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each ``(doc_id, text, lang)`` row.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate
      an earlier line; ``n_repeat_words``, the words covered by 5-grams that occur more than once;
    - ``base_failed``: true if there are too few words or too many repeated words;
    - ``character_distance`` and ``word_distance``: null if there is too little data to compare;
    - ``reason``, the first failed rule, and ``kept``, true if all rules pass.

    ``references`` defaults to :func:`build_language_references` on the input documents. Null or
    empty text has no words and fails. Documents whose language is null or has no reference are
    compared only with the character distribution pooled across languages. Duplicate rows get
    identical results. Texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    return _apply_quality_rules(
        docs.select("doc_id", "text", "lang"), rules, references
    ).drop("row")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    return _apply_quality_rules(docs, rules, references).filter("kept").select("row.*")


def build_language_references(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``character_shares``, ``common_words`` and their ``word_shares`` per ``lang``.

    The row with a null language holds the character distribution pooled across languages. All
    documents long enough to compare contribute, including low-quality ones, so shares are medians.
    They are computed within text length bands and then across bands: a cluster of duplicates or
    near-duplicates of any size has roughly one length, so it cannot dominate the other bands.
    """
    length = F.length("text")
    texts = docs.filter(length >= max(rules.min_characters_to_compare, 1)).select(
        "lang", "text", pmod(floor(8 * log(length)), lit(LENGTH_BANDS)).alias("band")
    )
    char_references = _build_character_references(texts, rules)
    return materialize(
        char_references.join(_build_word_references(texts, rules), "lang", "left")
    )


def _build_character_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    # Quantize shares so the exact median's aggregation state is bounded by the number of steps.
    char_counts = with_columns_evaluated_once(
        texts, counts=_count_character_classes(col("text")), length=F.length("text")
    )
    quantized_shares = transform(
        "counts", lambda n: F.round(n / col("length") * _SHARE_STEPS)
    )
    medians = array(
        *[F.median(col("steps")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]
    )
    rollup_langs = array_distinct(array("lang", lit(None)))
    return (
        char_counts.select("lang", "band", quantized_shares.alias("steps"))
        .groupBy("lang", "band")
        .agg(medians.alias("steps"), count("*").alias("n_documents"))
        .withColumn("lang", explode(rollup_langs))
        .groupBy("lang")
        .agg(medians.alias("steps"), F.sum("n_documents").alias("n_documents"))
        .filter(col("n_documents") >= rules.min_reference_documents)
        .select("lang", _normalize_counts(col("steps")).alias("character_shares"))
    )


def _build_word_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    short_word = when(F.length("word") <= rules.common_word_length, col("word"))
    word_counts = materialize(
        texts.filter(col("lang").isNotNull())
        .select("lang", "band", explode(split_on_whitespace(col("text"))).alias("word"))
        .groupBy("lang", "band", short_word.alias("word"))
        .count()
    )
    totals = word_counts.groupBy("lang", "band").agg(F.sum("count").alias("total"))
    totals = totals.withColumn("n_bands", count("*").over(Window.partitionBy("lang")))
    # Take the lower median, treating bands without the word as zero. A zero median yields null.
    shares_desc = sort_array(collect_list(col("count") / col("total")), asc=False)
    median = get(shares_desc, floor(F.max("n_bands") / 2).cast("int"))
    rank_window = Window.partitionBy("lang").orderBy(desc("share"), "word")
    candidates = word_counts.filter(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
    return (
        lookup_join(candidates, materialize(totals), ["lang", "band"], "word")
        .groupBy("lang", "word")
        .agg(median.alias("share"))
        .dropna()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= rules.n_common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "share"))).alias("top"))
        .select(
            "lang",
            col("top.word").alias("common_words"),
            col("top.share").alias("word_shares"),
        )
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    if references is None:
        references = build_language_references(docs, rules)
    pooled_ref = (
        references.filter(col("lang").isNull()).select("character_shares").first()
    )
    ref_char_shares = coalesce(
        "character_shares", lit(pooled_ref[0] if pooled_ref else None)
    )
    other_word_share = greatest(1 - _array_sum(col("word_shares")), lit(0.0))
    ref_word_shares = array_append("word_shares", other_word_share)

    text = coalesce("row.text", lit(""))
    words = col("words")
    char_counts = col("classes")
    df = docs.select(struct("*").alias("row"), "doc_id", "lang")
    df = lookup_join(df, references, ["lang"], "doc_id", "left")
    df = with_columns_evaluated_once(
        df, words=split_on_whitespace(text), classes=_count_character_classes(text)
    )
    n_words = size(words).cast("long")
    n_characters = _array_sum(char_counts).cast("long")
    counts_by_class = {
        name: char_counts[i].cast("long") for i, name in enumerate(_CLASS_NAMES)
    }
    metrics = {
        "n_words": n_words,
        "word_chars": n_characters - counts_by_class["space"],
        "n_symbols": counts_by_class["symbol"],
        "n_dup_lines": _count_duplicate_lines(text).cast("long"),
        "n_repeat_words": _count_repeated_words(words).cast("long"),
        "character_distance": when(
            n_characters >= rules.min_characters_to_compare,
            jensen_shannon_distance(_normalize_counts(char_counts), ref_char_shares),
        ),
        "word_distance": when(
            n_words >= rules.min_words_to_compare,
            jensen_shannon_distance(
                _word_shares(words, col("common_words")), ref_word_shares
            ),
        ),
    }

    def exceeds_threshold(distance_col: str, threshold: float, n_bins: int) -> Column:
        # A sample of n items over k bins diverges from its source by about (k - 1) / 8n nats. Use
        # the word count as n for both histograms, as characters in a name or number are correlated.
        noise = try_divide(lit((n_bins - 1) / (8 * math.log(2))), "n_words")
        return col(distance_col) > sqrt(threshold**2 + rules.noise_allowance * noise)

    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_classes = len(CHARACTER_CLASSES) + 1
    is_char_outlier = exceeds_threshold(
        "character_distance", rules.max_character_distance, n_classes
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.n_common_words + 1
    )
    reason = (
        when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(is_char_outlier, "unusual_characters")
        .when(is_word_outlier, "unusual_words")
    )
    return with_columns_evaluated_once(df, **metrics).select(
        "row",
        "doc_id",
        *metrics,
        (is_too_short | is_repetitive).alias("base_failed"),
        reason.alias("reason"),
        reason.isNull().alias("kept"),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 distance between two probability arrays, or null if either is null."""

    def compute_kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)) / 2)

    divergence = _array_sum(
        zip_with(
            left, right, lambda p, q: compute_kl_term(p, q) + compute_kl_term(q, p)
        )
    )
    return sqrt(F.abs(divergence))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _count_character_classes(text: Column) -> Column:
    """Count characters per class by removing each class in turn.

    Only the first pattern has to scan the whole text. Plain spaces are removed beforehand, which
    merges the letters into a few long runs.
    """

    def strip_and_count(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(F.length(remaining))
        return let(
            regexp_replace(remaining, f"{patterns[0]}++", ""),
            lambda stripped: concat(
                array(F.length(remaining) - F.length(stripped)),
                strip_and_count(stripped, patterns[1:]),
            ),
        )

    def count_with_spaces(compact_text: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(compact_text)
        space_index = _CLASS_NAMES.index("space")
        counts = strip_and_count(compact_text, list(CHARACTER_CLASSES.values()))
        return transform(
            counts, lambda n, i: when(i == space_index, n + n_spaces).otherwise(n)
        )

    return let(replace(text, lit(" ")), count_with_spaces)


def _word_shares(words: Column, common_words: Column) -> Column:
    """Return the relative frequency of each common word, followed by that of all other words."""

    def build_histogram(matches: Column) -> Column:
        common_counts = transform(
            common_words,
            lambda _, i: size(matches) - size(array_remove(matches, i + 1)),
        )
        counts = array_append(common_counts, size(words) - size(matches))
        return transform(counts, lambda n: try_divide(n, size(words)))

    def find_vocab_indices(vocab_csv: Column) -> Column:
        return array_remove(
            transform(words, lambda word: find_in_set(word, vocab_csv)), 0
        )

    return let(let(array_join(common_words, ","), find_vocab_indices), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    If any n-gram repeats, the 64-bit hashes are sorted to locate duplicates in O(n log n) time.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["window"] == prev_ngram["window"]) | (
                ngram["window"] == next_ngram["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def count_repeats(ngram_hashes: Column) -> Column:
        indexed_ngrams = transform(
            ngram_hashes, lambda h, i: struct(h.alias("window"), i.alias("start"))
        )
        starts = let(sort_array(indexed_ngrams), find_duplicate_starts)
        all_unique = size(array_distinct(ngram_hashes)) == size(ngram_hashes)
        return when(all_unique, 0).otherwise(let(starts, count_covered_words))

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            sequence(lit(0), size(word_hashes) - REPEAT_WINDOW),
            lambda start: xxhash64(
                *[get(word_hashes, start + i) for i in range(REPEAT_WINDOW)]
            ),
        )

    ngram_hashes = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return when(
        size(words) > REPEAT_WINDOW, let(ngram_hashes, count_repeats)
    ).otherwise(0)
