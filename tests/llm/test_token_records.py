from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from dimhistory.llm.token_records import (
    frame_record,
    read_token_records,
    unframe_records,
    write_token_records,
)
from dimhistory.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from tests.llm.corpus import generate_edge_case_documents, documents
from tests.llm.test_tokens import reference_token_ids
from tests.support import to_multiset, make_session

VOCABULARY = "byte_bpe_50k.json"


def write(spark, rows, output_dir, end_id=2) -> str:
    encoder = DocumentEncoder(spark, vocabulary_path(VOCABULARY), end_id)
    write_token_records(documents(spark, rows), encoder, str(output_dir))
    return str(output_dir)


def get_token_ids(record) -> tuple[int, ...]:
    return tuple(np.frombuffer(record.ids, ID_TYPE).tolist())


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    output_dir = tmp_path_factory.mktemp("token records")
    write(session, generate_edge_case_documents(), output_dir)
    return output_dir


def test_records_are_read_in_id_order_with_global_offsets(spark, stored):
    rows = generate_edge_case_documents()
    records = read_token_records(spark, str(stored)).collect()
    expected_ids = reference_token_ids(
        vocabulary_path(VOCABULARY), [text for _, text in rows], end_id=2
    )
    expected = Counter(
        (doc_id, tuple(ids)) for (doc_id, _), ids in zip(rows, expected_ids)
    )
    assert (
        Counter((record.doc_id, get_token_ids(record)) for record in records)
        == expected
    )
    sort_keys = [(record.doc_id is not None, record.doc_id or 0) for record in records]
    assert sort_keys == sorted(sort_keys)
    offsets = accumulate(
        (len(get_token_ids(record)) for record in records[:-1]), initial=0
    )
    assert [record.start for record in records] == list(offsets)


def test_record_files_are_readable_without_index(stored):
    files = list((stored / "records").iterdir())
    payloads = [
        payload for file in files for payload in unframe_records(file.read_bytes())
    ]
    assert len(files) > 1 and len(payloads) == len(generate_edge_case_documents())


def test_seeded_shuffle_is_deterministic_and_preserves_records(spark, stored):
    unshuffled, seed_1, seed_1_rerun, seed_2 = (
        read_token_records(spark, str(stored), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled != seed_1 == seed_1_rerun != seed_2
    assert to_multiset(unshuffled) == to_multiset(seed_1) == to_multiset(seed_2)


def test_detects_corrupted_or_truncated_frames():
    framed = frame_record(b"payload")
    assert list(unframe_records(framed + frame_record(b""))) == [b"payload", b""]
    for offset in range(1, len(framed)):
        # Simulate corruption with a bit flip or a truncation at this offset.
        flipped = framed[:offset] + bytes([framed[offset] ^ 1]) + framed[offset + 1 :]
        for corrupted in (flipped, framed[:offset]):
            with pytest.raises(ValueError, match="damaged"):
                list(unframe_records(corrupted))


def test_read_ignores_failed_attempt_file_but_fails_on_truncated_file(spark, tmp_path):
    path = write(spark, [(1, "wide ids")], tmp_path, end_id=70_000)
    (file,) = (tmp_path / "records").iterdir()
    # Simulate a partial file from a failed task attempt, then a truncated record file.
    file.with_name("000000-attempt.rec").write_bytes(file.read_bytes()[:9])
    assert [
        get_token_ids(record)[-1]
        for record in read_token_records(spark, path).collect()
    ] == [70_000]
    file.write_bytes(b"")
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(spark, path).collect()


def test_task_retries_write_each_record_exactly_once(spark, stored, tmp_path):
    class FlakyEncoder(DocumentEncoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost executor, made up for the test")
            return super().encode(texts)

    encoder = FlakyEncoder(spark, vocabulary_path(VOCABULARY), end_id=2)
    write_token_records(
        documents(spark, generate_edge_case_documents()), encoder, str(tmp_path)
    )
    retried_df, expected_df = (
        read_token_records(spark, str(path)) for path in (tmp_path, stored)
    )
    assert retried_df.collect() == expected_df.collect()


def test_empty_table_is_written_and_cannot_be_overwritten(spark, tmp_path):
    assert read_token_records(spark, write(spark, [], tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write(spark, [(1, "later")], tmp_path)
