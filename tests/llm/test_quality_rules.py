import random
import re

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_corpus_with_duplicates,
    mark_repeated_windows,
    frame,
    generate_text,
    split_on_whitespace,
)
from thumbscale.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    drop_low_quality,
)
from thumbscale.sources.tables import load


def test_counts_match_brute_force(spark):
    texts = make_corpus_with_duplicates(1, 8) + [
        "a\n\n \n\na\r\na\nb #*$%&|<>@\na",
        "\n \n \n",
    ]
    for row, text in zip(
        collect_sorted_by_id(apply_quality_rules(frame(spark, texts))),
        texts,
        strict=True,
    ):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == sum(mark_repeated_windows([words], 8)[0])


def test_each_rule_flags_violating_text(spark):
    rng = random.Random(2)
    valid_text = generate_text(rng, 90)
    lines = [generate_text(rng, 6) for _ in range(12)]
    cases = {
        "too_short": generate_text(rng, 19),
        "repeated_passages": f"{valid_text} {valid_text}",
        "word_length": " ".join(word * 4 for word in valid_text.split()),
        "symbols": valid_text.replace(" ", " | ", 15),
        "few_letters": " ".join(f"the {rng.random()}" for _ in range(30)),
        "shouting": valid_text.upper(),
        "stutter": " ".join(f"{word} {word}" for word in valid_text.split()),
        "few_stop_words": re.sub(r"\b(the|of|and) ", "", valid_text),
        "repeated_lines": valid_text + "\nyes" * 5,
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    *invalid_rows, valid_row, min_length_row = collect_sorted_by_id(
        apply_quality_rules(
            frame(spark, [*cases.values(), valid_text, generate_text(rng, 20)])
        )
    )
    assert all(
        name in row.failed_rules and not row.kept
        for name, row in zip(cases, invalid_rows, strict=True)
    )
    assert valid_row.kept and min_length_row.kept


def test_stop_word_rule_is_english_only_and_rules_can_be_overridden(spark):
    text = " ".join(
        f"sana{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    docs = spark.createDataFrame(
        [(text, "en"), (text, "fi"), (text, None)], "text string, lang string"
    )
    assert {row.lang for row in drop_low_quality(docs).collect()} == {"fi", None}
    assert (
        drop_low_quality(
            docs, [QualityRule("too_long", "n_words", most=64)], lang_col=None
        ).count()
        == 3
    )
    assert (
        drop_low_quality(docs, [QualityRule("too_long", "n_words", most=63)]).count()
        == 0
    )


def test_abuse_rule_requires_two_distinct_insults_and_minimum_density(spark):
    rng = random.Random(3)
    # The insults are synthetic test data.
    texts = [
        f"{generate_text(rng, 90)} Idiot! What a pathetic answer.",
        f"{generate_text(rng, 90)} Du Trottel, du Dummkopf.",
        f"{generate_text(rng, 90)} Sort your trash, as mixed trash is not collected.",
        f"{generate_text(rng, 900)} The clown played a stupid trick.",
        None,
    ]
    rows = collect_sorted_by_id(apply_quality_rules(frame(spark, texts)))
    assert [row.failed_rules for row in rows] == [
        ["abuse"],
        ["abuse"],
        [],
        [],
        ["too_short"],
    ]


def test_rule_results_agree_with_labels(spark, tables):
    labeled_df = apply_quality_rules(load(spark, tables, "documents")).join(
        load(spark, tables, "labels"), "doc_id"
    )
    rows = (
        labeled_df.filter("n_words >= 20")
        .select("lang", "quality", "toxic", "failed_rules", "kept")
        .toPandas()
    )
    assert rows.query("quality == 1 and toxic == 0").kept.mean() > 0.98
    assert rows.query("quality == 0").kept.mean() < 0.02
    well_formed_rates = (
        rows.failed_rules.map({"abuse"}.issuperset).groupby(rows.quality).mean()
    )
    assert well_formed_rates[1] > 0.98 and well_formed_rates[0] < 0.02
    is_abusive = rows.failed_rules.map(
        lambda failed_rules: "abuse" in list(failed_rules)
    )
    assert (
        is_abusive[(rows.toxic == 1) & (rows.lang == "en")].mean() > 0.9
        and not is_abusive[rows.toxic == 0].any()
    )
