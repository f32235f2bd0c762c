"""Lines of files that are read whole or by byte ranges."""

import random

import pytest

from reviewlake.sources.lines import lines_and_rejects, read_lines

FILES = {"a": b"one\ntwo\r\n\r\nthree", "cr": b"\r", "empty": b"", "newline": b"\n", "b/end": "é€😀\n".encode() * 40,
         "bad": b"fine\n" * 30 + b"\xff\n" + b"fine\n" * 30, "cut": "ends inside é".encode()[:-1],
         "long": b"x" * 500 + b"\r\ny\n" + b"z" * 300, "last\\r": b"a\nlast\r"}


def expected(files: dict) -> tuple[list, list]:
    lines, rejects = [], []
    for path, content in files.items():
        try:
            content.decode()
        except UnicodeDecodeError:
            rejects.append((path, len(content)))
            continue
        *ended, last = content.split(b"\n")
        at = 0
        for no, line in enumerate([*(x + b"\n" for x in ended), last]):
            if line:
                text = line[:-1].removesuffix(b"\r") if line.endswith(b"\n") else line
                lines.append((path, no + 1, text.decode(), at))
            at += len(line)
    return sorted(lines), sorted(rejects)


@pytest.mark.parametrize("range_bytes", [3, 7, 64, 1 << 20])
def test_ranges_give_the_same_lines(spark, tmp_path, range_bytes):
    r = random.Random(2)
    files = FILES | {"random": "".join(r.choices(["ab", "\n", "\r\n", "ü"], k=300)).encode()}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    listed = spark.createDataFrame([(p, len(c)) for p, c in files.items()], "path string, size long")
    lines, rejects = lines_and_rejects(read_lines(spark, str(tmp_path), listed, range_bytes, task_bytes=400))
    want_lines, want_rejects = expected(files)
    assert sorted(tuple(x) for x in lines.collect()) == want_lines
    assert sorted(tuple(x) for x in rejects.collect()) == want_rejects
