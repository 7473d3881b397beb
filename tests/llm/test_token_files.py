import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tillhouse.llm.token_files import count_tokens, write_token_files
from tillhouse.llm.tokenizing import default_vocabulary_path

SEPARATOR = 0x0101
END_OF_TEXT = 49407


def expected_token_counts(file_name: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for offset, token_id in enumerate(token_ids):
        if token_id == SEPARATOR:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 1 << 20)]
)
def test_count_tokens_matches_sequential_scan_for_any_block_size(
    spark, tmp_path, id_type, block_tokens
):
    # Adjacent token IDs can form the separator's byte sequence, but not aligned to an ID boundary.
    files = {
        "mixed": random.Random(0).choices([SEPARATOR, 0x0100, 0x0001, 5], k=300),
        "long": [5] * 500 + [SEPARATOR] * 3 + [6] * 200 + [SEPARATOR],
        "unterminated": [5] * 70,
        "lone": [SEPARATOR],
        "empty": [],
    }
    for file_name, token_ids in files.items():
        np.array(token_ids, id_type).tofile(tmp_path / file_name)
    actual = count_tokens(
        spark, str(tmp_path), SEPARATOR, id_type, block_tokens
    ).collect()
    expected = [
        row
        for file_name, token_ids in files.items()
        for row in expected_token_counts(file_name, token_ids)
    ]
    assert row_multiset(
        (Path(row.path).name, *row[1:]) for row in actual
    ) == row_multiset(expected)


def test_round_trip_preserves_document_and_token_ids(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (1, "a text that names <|endoftext|> itself"),
        (2, random_text(random.Random(0), 20_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    tokenizer.encode_special_tokens = True
    manifest = write_token_files(
        docs_df, str(tmp_path), default_vocabulary_path(), END_OF_TEXT
    ).collect()
    doc_ids = {(row.file, row.ordinal): row.doc_id for row in manifest}
    actual = []
    for row in count_tokens(
        spark, str(tmp_path), END_OF_TEXT, block_tokens=5_000
    ).collect():
        token_ids = np.fromfile(tmp_path / Path(row.path).name, "<u2")[
            row.start : row.start + row.n_tokens
        ]
        actual.append((doc_ids[Path(row.path).name, row.ordinal], *token_ids.tolist()))
    assert row_multiset(actual) == row_multiset(
        (key, *tokenizer.encode(text or "", add_special_tokens=False).ids)
        for key, text in rows
    )


def test_empty_input_produces_no_documents(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), default_vocabulary_path(), END_OF_TEXT
    ).isEmpty()
    assert count_tokens(spark, str(tmp_path), END_OF_TEXT).isEmpty()


def test_separator_in_tokenized_text_raises_and_leaves_no_files(spark, tmp_path):
    (token_id,) = Tokenizer.from_file(default_vocabulary_path()).encode("the").ids
    with pytest.raises(Exception, match="holds the separator"):
        write_token_files(
            documents(spark, [(1, "the end")], partitions=1),
            str(tmp_path),
            default_vocabulary_path(),
            token_id,
        )
    assert list(tmp_path.iterdir()) == []


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\x05\x00\x05")
    with pytest.raises(Exception, match="whole ids"):
        count_tokens(spark, str(tmp_path), SEPARATOR)
