"""The import command, run in processes that share nothing but the warehouse folder."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

from tests.conftest import data_root


def _import(kind: str, folder: str, warehouse) -> dict[str, int]:
    conf = {"spark.sql.warehouse.dir": f"{warehouse}/dw", "spark.checkpoint.dir": f"{warehouse}/work"}
    args = " ".join(f"--conf {key}={value}" for key, value in conf.items())
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"--master local[2] {args} pyspark-shell"}
    done = subprocess.run([sys.executable, "-m", "reviewlake", "import", kind, folder, "reviews_dw"],
                          env=env, cwd=warehouse, capture_output=True, text=True, check=True)
    return {name: int(rows) for name, rows in (line.split("\t") for line in done.stdout.splitlines() if "\t" in line)}


def test_later_process_finds_the_tables(tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    folder = os.path.join(data_root(), "sf0.001")
    first = _import("business", folder, tmp_path)
    categories = pq.read_table(tmp_path / "dw/reviews_dw.db/categories").to_pylist()
    second = _import("business", folder, tmp_path)
    assert second["business"] == 2 * first["business"] > 0
    assert second["categories"] == first["categories"]
    key = str
    assert sorted(pq.read_table(tmp_path / "dw/reviews_dw.db/categories").to_pylist(), key=key) == sorted(categories, key=key)
