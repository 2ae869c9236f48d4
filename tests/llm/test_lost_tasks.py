"""Tests that results are unchanged when tasks fail mid-run and are retried, as on executor loss."""

import random
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, random_words
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.language_model import backoff_scores
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.queries import standard_mix


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicates,
        standard_mix,
        partial(backoff_scores, block_bytes=2000),
    ],
)
def test_operator_output_is_unchanged_when_every_input_task_is_retried(operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 40)) for _ in range(20)]
    docs = documents(rng.choice(texts) + rng.choice(["", " more"]) for _ in range(60))
    docs = docs.withColumn("source", F.lit("web")).coalesce(2)
    assert_rows_equal(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)),
        collect_rows(operator(docs)),
    )
