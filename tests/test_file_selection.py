"""Files are chosen by their own names only, whatever Spark's file index would hide."""

import os
from reviewlake.streaming import directory

FILES = {"_d/a.txt": b"in folder\n", "_y=1.txt": b"hidden\n", "x._COPYING_": b"copying\n", "b.txt": b"one\rtwo\r\nlast\r", ".dot": b"no\n",
         "e.txt": b"", "bin.dat": b"\xff\xfe"}


def landing(root) -> str:
    for path, content in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as f:
            f.write(content)
    os.utime(f"{root}/b.txt", (100_000_000, 100_000_000))  # a file from 1973
    return str(root)


def test_streams_read_every_visible_file_once(spark, tmp_path):
    root = landing(tmp_path / "in")

    def ingest() -> list[tuple]:
        directory.start_line_ingest(spark, root, str(tmp_path / "sink"), str(tmp_path / "log"),
                                    {"availableNow": True}).awaitTermination()
        return sorted(tuple(r) for r in directory.read_ingested_lines(spark, str(tmp_path / "sink")).collect())

    first = [("_d/a.txt", 1, "in folder"), ("b.txt", 1, "one\rtwo"), ("b.txt", 2, "last\r"), ("x._COPYING_", 1, "copying")]
    assert ingest() == first
    with open(f"{root}/_d/a.txt", "ab") as f:
        f.write(b"delivered again\n")
    with open(f"{root}/_d/c.txt", "wb") as f:
        f.write(b"later\n")
    assert ingest() == sorted([*first, ("_d/c.txt", 1, "later")])
    assert [r.path for r in spark.read.parquet(str(tmp_path / "sink/rejects")).collect()] == ["bin.dat"]
