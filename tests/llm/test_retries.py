"""Tests that task and stage retries do not drop or duplicate rows."""

import pytest

from shelfmate.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from shelfmate.llm.packing import pack_documents
from shelfmate.llm.queries import WORD_VOCABULARY_FILE
from shelfmate.llm.simhash import drop_near_duplicates
from shelfmate.llm.token_files import read_token_files, write_token_files
from shelfmate.llm.tokens import get_vocabulary_path
from shelfmate.sources.scratch import scratch_path
from tests.helpers import fail_first_task_attempt, rows, table
from tests.llm.helpers import made_up_prose
from tests.losses import losing_shuffle_output


def packed(docs):
    return pack_documents(docs, get_vocabulary_path(WORD_VOCABULARY_FILE), 0)


def stored(docs):
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, get_vocabulary_path(WORD_VOCABULARY_FILE), 2)
    return read_token_files(docs.sparkSession, path)


@pytest.mark.parametrize(
    "job", [drop_exact_duplicates, drop_near_duplicates, packed, stored]
)
def test_task_retries_do_not_change_result(spark, job):
    records = [(n % 50, made_up_prose(n % 25)) for n in range(60)]
    docs = table(spark, records, "doc_id bigint, text string").coalesce(3)
    assert rows(job(fail_first_task_attempt(docs))) == rows(job(docs))


@pytest.mark.parametrize(
    "job",
    [exact_duplicates, drop_exact_duplicates, drop_near_duplicates, packed, stored],
)
def test_lost_shuffle_output_does_not_change_result(spark, job):
    records = [
        (n % 50, made_up_prose(n % 25, 900) + " more" * (n % 2)) for n in range(60)
    ]
    docs = table(spark, records, "doc_id bigint, text string").coalesce(3)
    with losing_shuffle_output(spark):
        actual = rows(job(docs))
    assert actual == rows(job(docs))
