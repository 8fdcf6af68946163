import random

import numpy as np
import pytest

from aislewise.errors import InvalidDataError
from aislewise.llm.token_counts import count_tokens
from tests.support import collect_sorted_rows

EOS_TOKEN_ID = 0x0101


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 20)]
)
def test_document_lengths_round_trip_through_binary_files(
    spark, tmp_path, id_type, block_tokens
):
    rng, expected = random.Random(6), []
    (tmp_path / "more shards").mkdir()
    files = {
        "a.bin": [0, 0, 3, 900, 6, 0, 1, 13],
        "more shards/b%20.bin": [6, 6, 20],
        "c.bin": [500],
        "d.bin": [],
    }
    for name, lengths in files.items():
        token_ids = []
        for doc_no, length in enumerate(lengths):
            terminated = name == "a.bin" or doc_no < len(lengths) - 1
            expected.append(
                (f"file:{tmp_path}/{name}", doc_no, len(token_ids), length, terminated)
            )
            # Adjacent IDs can form the EOS byte pattern across a token boundary.
            token_ids += (
                rng.choices([0x0100, 0x0001], k=length) + [EOS_TOKEN_ID] * terminated
            )
        (tmp_path / name).write_bytes(
            np.array(token_ids, id_type).tobytes() + b"\1" * (name == "c.bin")
        )
    assert collect_sorted_rows(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, id_type, block_tokens)
    ) == sorted(expected)


def test_empty_directory_returns_no_rows_and_out_of_range_eos_raises(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).isEmpty()
    with pytest.raises(InvalidDataError):
        count_tokens(spark, str(tmp_path), 70_000)
