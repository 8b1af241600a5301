"""Token counts of small made-up token files, with documents that cross and fill blocks."""

from __future__ import annotations

import numpy as np

from carelake.llm.token_files import count_file_tokens


def test_counts_equal_a_plain_scan(spark, tmp_path):
    draw = np.random.default_rng(6)
    files = {"a": [5, 0, 0, 40, 7], "b": [100], "c": [], "d": draw.integers(0, 30, 200).tolist(), "e 1": [3]}
    for name, lengths in files.items():
        ids = [x for n in lengths for x in [*draw.integers(0, 9, n), 9]]
        if name in "be 1":
            ids = ids[:-1]
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes() + b"\1" * (name == "b"))
    got = count_file_tokens(spark, str(tmp_path), 9, "<u2", block_tokens=16).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.file, r.document)):
        found.setdefault(r.file.rsplit("/", 1)[1].replace("%20", " "), []).append((r.document, r.start, r.tokens))
    assert found == {name: [(i, sum(lengths[:i]) + i, n) for i, n in enumerate(lengths)] for name, lengths in files.items() if lengths}
