import pytest

from tests.llm.corpora import collect_sorted_by_id, make_corpus_with_duplicates, frame
from tests.losses import losing_shuffles
from thumbscale.llm.decontamination import find_contamination
from thumbscale.llm.kneser_ney import train
from thumbscale.llm.near_dedup import find_near_duplicates
from thumbscale.llm.quality_classifier import classify_by_perplexity
from thumbscale.llm.substring_dedup import remove_repeated_words
from thumbscale.llm.suffix_dedup import remove_repeated_bytes


def contamination_by_first_text(docs):
    return find_contamination(
        docs, docs.filter("doc_id = 0").withColumnRenamed("doc_id", "item_id")
    )


def perplexity_under_own_model(docs):
    return classify_by_perplexity(docs, train(docs), passes=1)


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_words,
        remove_repeated_bytes,
        find_near_duplicates,
        contamination_by_first_text,
        perplexity_under_own_model,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    docs = frame(spark, make_corpus_with_duplicates(5, 40))
    expected_rows = collect_sorted_by_id(operator(docs))
    with losing_shuffles(spark):
        assert collect_sorted_by_id(operator(docs)) == expected_rows
