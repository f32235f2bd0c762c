"""Restarted and replayed streaming batches neither lose nor repeat lines."""

import os
from collections import Counter

from reviewlake.streaming import directory as sd

ONCE = {"availableNow": True}


def _drop(watch, name, text):
    path = os.path.join(watch, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text)


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _run(query):
    query.awaitTermination()


def test_replayed_batches_leave_outputs_unchanged(spark, tmp_path):
    watch = str(tmp_path / "watch")
    # Made-up vehicle position files for the test, one of them not UTF-8.
    _drop(watch, "a/v1.csv", b"v1,2024-01-01 10:00:00,1,2\nv1,2024-01-01 10:01:00,1,3\n")
    _drop(watch, "a/v2.csv", b"v2,2024-01-01 11:00:00,5,6\r\nv2,2024-01-01 11:05:00,5,7")
    _drop(watch, "b/bad.csv", b"\xff\xfe")
    lines_out, cells_out, text_out = str(tmp_path / "lines"), str(tmp_path / "traj"), str(tmp_path / "text")
    ck = {k: str(tmp_path / f"ck-{k}") for k in ("lines", "cells", "text")}

    def run_all():
        _run(sd.start_line_ingest(spark, watch, lines_out, ck["lines"], ONCE))
        _run(sd.start_cell_ingest(spark, watch, cells_out, ck["cells"], trigger=ONCE))
        _run(sd.start_compaction(spark, watch, text_out, ck["text"], roll_seconds=0, trigger=ONCE))

    run_all()
    _drop(watch, "b/v3.csv", b"v3,2024-01-02 09:00:00,0,0\n")
    _drop(watch, "a/v1.csv", b"v1,2024-01-01 10:00:00,1,2\nv1,2024-01-01 10:01:00,1,3\n")  # delivered again
    run_all()
    for c in ck.values():
        _forget_last_commit(c)
    run_all()

    expected = Counter([("a/v1.csv", 1, "v1,2024-01-01 10:00:00,1,2"), ("a/v1.csv", 2, "v1,2024-01-01 10:01:00,1,3"),
                        ("a/v2.csv", 1, "v2,2024-01-01 11:00:00,5,6"), ("a/v2.csv", 2, "v2,2024-01-01 11:05:00,5,7"),
                        ("b/v3.csv", 1, "v3,2024-01-02 09:00:00,0,0")])
    lines = Counter(tuple(r) for r in sd.read_ingested_lines(spark, lines_out).select("path", "line_no", "value")
                    .collect())
    assert lines == expected
    assert [r.path for r in spark.read.parquet(f"{lines_out}/rejects").collect()] == ["b/bad.csv"]
    cells = sd.read_stream_cells(spark, cells_out).collect()
    assert Counter(r.value for r in cells) == Counter(v for _, _, v in expected)
    assert len({r.row_key for r in cells}) == 5
    assert Counter(r.value for r in sd.read_compacted(spark, text_out).collect()) == Counter(v for _, _, v in expected)
