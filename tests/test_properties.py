"""Property tests: each generated example is a whole batch of inputs checked in one Spark job."""

import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(names=st.lists(st.text(min_size=0, max_size=6), min_size=1, max_size=60, unique=True),
       parts=st.integers(min_value=1, max_value=7))
def test_dense_ids_follow_code_point_order(spark, tmp_path_factory, names, parts):
    from reviewlake.operators.ids import dense_ids
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
    work = str(tmp_path_factory.mktemp("ids"))
    got = {r.name: r.id for r in dense_ids(df, ["name"], "id", work, start=1, partitions=parts).collect()}
    ordered = sorted(names, key=lambda s: s.encode("utf-8"))
    assert got == {n: i + 1 for i, n in enumerate(ordered)}


@given(text=st.lists(st.sampled_from(["a", "b,1", "", "\r", "é", "x,y,z", "\n", "\r\n"]), max_size=8).map("".join))
def test_file_lines_match_python(text):
    from reviewlake.sources.lines import split_lines
    *ended, last = text.split("\n")
    assert split_lines(text.encode()) == [x.removesuffix("\r") for x in ended] + ([last] if last else [])


def _py_hours(text):
    if text is None or "|" not in text:
        return (None, None, None)
    day, rest = text.split("|", 1)
    if rest.endswith("-"):
        rest = rest[:-1]
    pieces = rest.split("-")

    def piece(i):
        return (pieces[i] or None) if i < len(pieces) else None
    return (day, piece(0), piece(1))


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="Mon|-:0189", max_size=14)), min_size=1, max_size=40))
def test_hours_parsing_matches_python(spark, texts):
    from reviewlake.functions.hours import parse_hours_text
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, h string")
    parts = parse_hours_text("h")
    got = {r.i: (r.day, r.open, r.close) for r in
           df.select("i", parts["day"].alias("day"), parts["open"].alias("open"), parts["close"].alias("close"))
           .collect()}
    assert got == {i: _py_hours(t) for i, t in enumerate(texts)}


@SETTINGS
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64).filter(lambda x: abs(x) < 1e300),
                       min_size=1, max_size=40))
def test_geo_text_reads_back_exactly(spark, values):
    from reviewlake.functions.geo import plain_double_text
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    for r in df.select("i", plain_double_text(F.col("x")).alias("t")).collect():
        v = values[r.i]
        assert "E" not in r.t and "." in r.t
        assert struct.pack("d", float(r.t)) == struct.pack("d", v)


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=60),
       parts=st.integers(min_value=1, max_value=5))
def test_components_do_not_depend_on_partitioning(spark, tmp_path_factory, edges, parts):
    from reviewlake.operators.graph import connected_components
    v = spark.createDataFrame([(i,) for i in range(31)], "id long").repartition(parts)
    e = spark.createDataFrame(edges or [(0, 0)], "src long, dst long").repartition(parts)
    got = {r.id: r.component for r in connected_components(v, e, str(tmp_path_factory.mktemp("cc"))).collect()}
    parent = list(range(31))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {i: find(i) for i in range(31)}
