"""Tests that the block-wise separator scan matches a sequential read of each token file."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import DataFrame

from platewatch.llm.token_counts import count_tokens
from platewatch.sources.binary_files import list_files
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

END = 9
FILES = {
    "many.bin": np.random.default_rng(0).integers(0, 12, 3000).tolist(),
    "across blocks.bin": [1] * 500 + [END] + [2] * 300,
    "only-ends.bin": [END] * 14,
    "no-end.bin": [3] * 20,
    "one.bin": [END],
    "empty.bin": [],
}


def count_tokens_sequentially(file_name: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for position, token in enumerate(token_ids):
        if token == END:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


def collect_by_file_name(counts_df: DataFrame) -> list[tuple]:
    return sorted(
        (unquote(Path(path).name), *rest) for path, *rest in counts_df.collect()
    )


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 7), (">u4", 1 << 20)])
def test_counts_document_tokens_across_block_boundaries(
    any_scale, tmp_path, id_type, block_tokens
):
    for name, token_ids in FILES.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    counts_df = count_tokens(
        list_files(any_scale, str(tmp_path)), END, id_type, block_tokens
    )
    assert collect_by_file_name(counts_df) == sorted(
        row
        for name, token_ids in FILES.items()
        for row in count_tokens_sequentially(name, token_ids)
    )


def test_handles_file_listing_edge_cases_and_truncated_token(spark, tmp_path):
    # The separator's bytes also span the first two tokens; this unaligned match must be ignored.
    (tmp_path / "cut.bin").write_bytes(bytes([1, END, 0, 1, END, 0, 5, 0, END]))
    file_rows = [(str(tmp_path / "cut.bin"), 9)] * 2 + [
        (None, 4),
        ("unsized", None),
        ("empty", 0),
    ]
    files_df = with_conflicting_columns(
        make_df(spark, "path string, length bigint", file_rows),
        "tokens",
        "block",
        "start",
    )
    assert collect_by_file_name(count_tokens(files_df, END)) == [
        ("cut.bin", 0, 0, 2, True),
        ("cut.bin", 1, 3, 1, False),
    ]
    assert count_tokens(files_df.limit(0), END).collect() == []
