"""Small files of many batches are written together, once they are large or old enough."""

import glob
import os
import time

from reviewlake.streaming import directory as sd

ONCE = {"availableNow": True}


def _drop(root, number: int) -> str:
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/f{number}.txt", "w") as f:
        f.write(f"line of file {number:2}\n")  # 16 bytes
    return str(root)


def _outputs(tmp_path) -> list[list[str]]:
    return sorted(sorted(open(p).read().splitlines()) for p in glob.glob(str(tmp_path / "out/*/part-*")))


def _run(spark, tmp_path, **settings):
    sd.start_compaction(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "log"), trigger=ONCE,
                        **settings).awaitTermination()


def test_ten_batches_give_one_file(spark, tmp_path):
    lines = [f"line of file {i:2}" for i in range(10)]
    for i in range(9):
        _drop(tmp_path / "in", i)
        _run(spark, tmp_path, roll_bytes=160)
        assert not _outputs(tmp_path)
    _drop(tmp_path / "in", 9)
    _run(spark, tmp_path, roll_bytes=160)
    assert _outputs(tmp_path) == [lines]
    _drop(tmp_path / "in", 10)
    _run(spark, tmp_path, roll_bytes=160)
    assert _outputs(tmp_path) == [lines]
    _run(spark, tmp_path, roll_bytes=160, roll_seconds=0)  # the end of the stream
    assert _outputs(tmp_path) == [lines, ["line of file 10"]]


def test_old_files_are_written_without_new_ones(spark, tmp_path):
    _drop(tmp_path / "in", 1)
    query = sd.start_compaction(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "log"),
                                roll_seconds=4, poll_seconds=0.5)
    try:
        until = time.time() + 60
        while not _outputs(tmp_path) and time.time() < until:
            time.sleep(0.2)
    finally:
        query.stop()
    assert _outputs(tmp_path) == [["line of file  1"]]
