"""Test that operators whose tasks write files are idempotent under task retries."""

import random

import pytest
from pyspark import TaskContext

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_words
from tests.llm.test_warc import ARC_V1_RECORDS, ARC_V2_RECORDS
from tests.rows import collect_tuples
from tiffin.llm.queries import write_and_summarize_tokens
from tiffin.llm.substring_dedup import remove_repeated_spans
from tiffin.llm.warc import convert_arc_to_warc, read_warc


def build_corpus(spark):
    words = generate_words(random.Random(16), 400)
    overlapping_docs = [(n, " ".join(words[20 * n : 20 * n + 100])) for n in range(12)]
    return create_documents_df(spark, [*overlapping_docs, *EDGE_CASE_ROWS])


def token_files(spark, _):
    return write_and_summarize_tokens(build_corpus(spark))


def automata(spark, _):
    return remove_repeated_spans(build_corpus(spark)).select("doc_id", "text")


def archives(spark, folder):
    for name, records in {"one.arc": ARC_V1_RECORDS, "two.arc": ARC_V2_RECORDS}.items():
        (folder / name).write_bytes(b"".join(records))
    convert_arc_to_warc(spark, str(folder), str(folder / "warc"))
    return read_warc(spark, str(folder / "warc")).drop("archive")


def fail_first_task_attempts(spark, monkeypatch, failure_marker):
    """Fail each mapInArrow task once, after it writes its files but before it reports success."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise InterruptedError("lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize("job", [token_files, automata, archives])
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, monkeypatch, tmp_path_factory, job
):
    expected = collect_tuples(job(spark, tmp_path_factory.mktemp("calm")))
    failure_marker = tmp_path_factory.mktemp("marks") / "lost"
    fail_first_task_attempts(spark, monkeypatch, failure_marker)
    assert collect_tuples(job(spark, tmp_path_factory.mktemp("retried"))) == expected
    assert expected and failure_marker.exists()
