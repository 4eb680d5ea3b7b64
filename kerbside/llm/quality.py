"""Filter low-quality documents using two fixed rules and a decision list learned from labels.

Statistics and rules are built-in Spark expressions, so evaluating a corpus takes a single scan
with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000

_WINDOW_WORDS = 5
_WORD = r"[^\x20\x09-\x0D]+"
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_exclamations": r"[!?]",
}
# Features for learned rules. Each is a ratio of two statistics, so it is independent of text length.
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
}


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only lines
    containing a word are counted, and ``n_dup_lines`` counts those equal to an earlier line.
    ``n_repeat_words`` counts words covered by a word 5-gram that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))
    parts = struct(
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        # Most characters are in no counted class, so strip them once instead of rescanning per class.
        regexp_replace(text, r"[a-z ]+", "").alias("unusual"),
    )

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        for name, pattern in _CHARACTER_CLASSES.items():
            counts[name] = regexp_count(parts["unusual"], lit(pattern))
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _evaluate_once(parts, compute_counts)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn rules that reject documents similar to those labelled 0.

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by a
    hash of their ids. Null labels and ids are ignored, and an id with multiple labels takes the
    lowest. Returns no rules unless both classes are present.
    """
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.min("label") == 0).alias("is_junk"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    stats_df = _with_text_statistics(
        texts.join(broadcast(sampled_labels), "id"), "text"
    )
    sample_key = xxhash64("doc.id", "stats").alias("draw")
    training_df = stats_df.select(
        sample_key, "doc.is_junk", *_build_feature_columns().values()
    )
    rows = training_df.orderBy("draw").limit(max_examples).collect()
    features = {name: np.array([row[name] for row in rows]) for name in _RATIO_FEATURES}
    return learn_rules(features, np.array([row["is_junk"] for row in rows], bool))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Return each input row as ``doc``, with ``stats``, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or
    if more than 20% of its words are repeats. ``rejected_by`` is the first matching learned rule.
    A text is kept if neither applies. Each row is evaluated independently on its full text, so
    duplicate rows get the same result. Input columns are nested under ``doc`` and cannot collide
    with output columns. Empty input produces empty output.
    """
    n_words = col("stats.n_words")
    n_repeat_words = col("stats.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return (
        _with_text_statistics(docs, text_column)
        .withColumns(
            {
                "base_failed": base_failed,
                "rejected_by": first_matching_rule(rules, _build_feature_columns()),
            }
        )
        .withColumn("kept", ~col("base_failed") & isnull("rejected_by"))
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    return evaluate_quality(docs, rules, text_column).filter("kept").select("doc.*")


def _with_text_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    # Explode blocks predicate pushdown, which would recompute the statistics for each reference.
    stats = explode(array(compute_text_statistics(col(text_column))))
    return docs.select(struct("*").alias("doc"), stats.alias("stats"))


def _build_feature_columns() -> dict[str, Column]:
    stats = col("stats")
    return {
        name: (stats[numerator] / greatest(stats[denominator], lit(1))).alias(name)
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting n-gram hashes."""

    def hash_ngram(word: Column, idx: Column) -> Column:
        return xxhash64(word, *(words[idx + step] for step in range(1, _WINDOW_WORDS)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, idx - 1)["hash"], get(sorted_ngrams, idx + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(lit(_WINDOW_WORDS), start - get(starts, idx - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda total, n: total + n
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, idx: struct(h.alias("hash"), idx.alias("start"))
        )
        n_repeated = _evaluate_once(
            _evaluate_once(sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    n_ngrams = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    return _evaluate_once(
        transform(F.slice(words, 1, n_ngrams), hash_ngram), count_from_hashes
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once even if it is referenced per array element."""
    return transform(array(value), func)[0]
