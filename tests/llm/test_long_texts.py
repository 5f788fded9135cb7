"""Every corpus job on texts of a million characters of one kind."""

from __future__ import annotations

import time

import pytest

from clickreports.llm import (
    exact_duplicates,
    near_duplicates,
    token_files,
)

LENGTH = 1_000_000
#: Seconds for all texts together; a job that reads a text again for every character takes days.
LIMIT = 100


@pytest.fixture(scope="module")
def docs(spark):
    texts = [part * (LENGTH // len(part)) for part in (" ", "\n", "7", "a", "-", " \n", "1 ", "k=")] + ["a" * LENGTH + "@"]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "7 " * 12), (2, "1 " * 12)], "item_id long, text string")


def test_token_files_of_long_texts(spark, docs, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/tokens")
    assert token_files.read_documents(spark, f"{scratch_dir}/tokens").count() == 9
