"""Corpus operators return the same rows when shuffle and cache data is lost between or after their steps."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.test_lost_executors import simulate_executor_loss
from wardcast.llm.near_duplicates import drop_near_duplicates
from wardcast.llm.personal_data import replace_texts
from wardcast.llm.repeated_passages import remove_repeats
from wardcast.sources.scratch import ScratchDir

# The name and email address are synthetic.
TEXTS = [
    *(replace_random_words(generate_text(1, 200), seed, seed % 2) for seed in range(6)),
    *(
        f"{generate_text(seed, 30)} Quillon quillon@mail.example"
        for seed in range(2, 5)
    ),
    generate_text(5, 50),
    None,
]


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, remove_repeats, replace_texts]
)
def test_executor_loss_does_not_change_results(spark, monkeypatch, operator):
    docs = documents(spark, TEXTS).repartition(2)
    original_store = ScratchDir.store
    expected = sorted(operator(docs).collect())

    def store_with_executor_loss(scratch: ScratchDir, df: DataFrame) -> DataFrame:
        stored_df = original_store(scratch, df)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_with_executor_loss)
    result_df = operator(docs)
    assert sorted(result_df.collect()) == expected
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
