"""Filter low-quality text with heuristic thresholds, following Rae et al. (2021), "Scaling Language Models".

The rules compile to a single expression of built-in functions, so they need no shuffle and no Python on executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    get,
    length,
    lit,
    map_concat,
    map_from_arrays,
    regexp_count,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from thumbscale.functions.columns import evaluate_once
from thumbscale.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    hash_ngrams,
    let,
    split_normalized_words,
    split_on_whitespace,
)
from thumbscale.llm.frames import (
    text_or_empty,
    get_unique_column_name,
    with_struct_fields,
)

REPEAT_WINDOW = 8

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist im nicht dem ein eine als auch es",
    "en": "the of and to a in is that it for was on with as be by are this at have from or",
    "es": "de la que el en y a los las se del un por con no una su para es al lo como",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur à il au",
}
# Common abusive terms in each language.
INSULTS = {
    "de": "abschaum arschloch depp drecksau dummkopf hurensohn idiot mistkerl schlampe trottel vollidiot wichser",
    "en": """asshole bastard bitch clown cretin dickhead disgusting dumbass idiot idiots imbecile jackass jerk loser
        losers moron morons pathetic scum scumbag slut stupid trash twat wanker whore worthless""",
    "es": "cabrón capullo escoria estúpida estúpido gilipollas idiota imbécil malparido pendejo puta subnormal",
    "fr": "abruti connard connasse crétin débile enculé enfoiré idiot imbécile ordure salaud salope",
}


@dataclass(frozen=True)
class QualityRule:
    """A rule that fails when the metric named by ``measure`` is outside the inclusive range ``least`` to ``most``.

    The rule is skipped if the text has fewer than ``from_words`` words or the metric is null.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def fails(self, metrics: Mapping[str, Column]) -> Column:
        value = metrics[self.measure]
        out_of_range = (value < lit(self.least)) | (value > lit(self.most))
        return out_of_range & (metrics["n_words"] >= self.from_words)


TOO_SHORT = QualityRule("too_short", "n_words", least=20)
REPEATED_PASSAGES = QualityRule("repeated_passages", "repeat_word_ratio", most=0.3)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("word_length", "mean_word_length", least=2.5, most=12),
    QualityRule("symbols", "symbols_per_word", most=0.1),
    QualityRule("few_letters", "letter_ratio", least=0.5),
    QualityRule("shouting", "upper_case_ratio", most=0.4),
    QualityRule("stutter", "stutter_ratio", most=0.3),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02, from_words=50),
    QualityRule("abuse", "insult_ratio", most=0.005),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("bullet_lines", "bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_lines", "ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add quality metrics, the names of any ``failed_rules``, and a ``kept`` flag that is true if no rule failed.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once in the text. Stop
    words are only counted for languages in ``STOP_WORDS``, so that rule is skipped for other or null languages.
    ``INSULTS`` are counted in any language, but only if the text has at least two distinct ones, because many also
    have a harmless meaning.

    Null or empty texts have zero counts and null ratios, and fail as too short. Rows are evaluated independently, so
    duplicate rows get identical results. Added columns replace existing columns of the same name.
    """
    return with_struct_fields(
        docs, evaluate_once(_evaluate_rules(rules, text_col, lang_col))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, without adding columns."""
    kept_col = get_unique_column_name(docs)
    flagged_df = docs.select(
        "*",
        evaluate_once(_evaluate_rules(rules, text_col, lang_col)["kept"]).alias(
            kept_col
        ),
    )
    return flagged_df.filter(kept_col).drop(kept_col)


def _evaluate_rules(
    rules: Sequence[QualityRule], text_col: str, lang_col: str | None
) -> Column:
    text = text_or_empty(text_col)
    lang = text_or_empty(lang_col) if lang_col else lit("")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    counts = map_concat(
        _character_counts(text),
        let(split_on_whitespace(text), lambda words: _word_counts(words, lang)),
        let(lines, _line_counts),
        let(
            F.filter(
                split_normalized_words(text),
                lambda word: word.isin(_merge_word_lists(INSULTS)),
            ),
            _insult_counts,
        ),
    )

    def build_result(count_map: Column) -> Column:
        metrics = _compute_metrics(count_map)
        failures = array(
            *(when(rule.fails(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(failures)
        fields = {
            **metrics,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return let(counts, build_result)


def _compute_metrics(counts: Column) -> dict[str, Column]:
    count_names = (
        "n_words",
        "n_lines",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "letter_ratio": ("n_letters", "word_chars"),
        "upper_case_ratio": ("n_upper_case", "n_letters"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "insult_ratio": ("n_insults", "n_words"),
        "stutter_ratio": ("n_stutters", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    metrics = {name: counts[name].cast("long") for name in count_names}
    return metrics | {
        name: try_divide(counts[num], counts[denom])
        for name, (num, denom) in ratios.items()
    }


def _build_count_map(**counts: Column) -> Column:
    return map_from_arrays(lit(list(counts)), array(*counts.values()))


def _merge_word_lists(words_by_lang: Mapping[str, str]) -> list[str]:
    return sorted({word for words in words_by_lang.values() for word in words.split()})


def _character_counts(text: Column) -> Column:
    return _build_count_map(
        n_symbols=regexp_count(text, lit("[#*$%&|<>]")),
        n_letters=length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        n_upper_case=regexp_count(text, lit(r"\p{Lu}")),
    )


def _word_counts(words: Column, lang: Column) -> Column:
    # Use the combined stop word list for every supported language to tolerate mixed-language and mislabelled texts.
    stop_words = _merge_word_lists(STOP_WORDS)
    return _build_count_map(
        n_words=size(words),
        word_chars=length(array_join(words, "")),
        n_stop_words=when(
            lang.isin(*STOP_WORDS),
            size(F.filter(words, lambda word: word.isin(stop_words))),
        ),
        n_stutters=size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        n_repeat_words=let(
            hash_ngrams(words, REPEAT_WINDOW), _count_words_in_repeated_windows
        ),
    )


def _insult_counts(insults: Column) -> Column:
    return _build_count_map(
        n_insults=when(size(array_distinct(insults)) > 1, size(insults)).otherwise(0)
    )


def _line_counts(lines: Column) -> Column:
    return _build_count_map(
        n_lines=size(lines),
        n_dup_lines=size(lines) - size(array_distinct(lines)),
        n_bullet_lines=size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s"))
        ),
        n_ellipsis_lines=size(
            F.filter(lines, lambda line: right(line, lit(5)).rlike(r"(\.\.\.|…)\s*$"))
        ),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent, so the cost is O(n log n). Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    n_covered = let(
        let(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(n_covered)
