"""CSV records read in small blocks against Python's CSV reader."""

from __future__ import annotations

import csv
import io

import numpy as np
import pytest

from inkframe.sources.csv_records import read_csv_records


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("block", ["50", "128m"])
def test_line_breaks_in_fields(spark, tmp_path, end, block):
    rng = np.random.default_rng(6)
    folder = tmp_path / "saved"
    folder.mkdir()
    want = []
    for name, n_rows in (("a.csv", 150), ("b.csv", 20), ("header_only.csv", 0)):
        # made-up fields of quotes, commas, blanks and line breaks, some longer than a block
        rows = [["".join(rng.choice(list('ab", \n\\É'), size=rng.choice([0, 1, 4, 90], p=[0.1, 0.3, 0.55, 0.05]))) for _ in range(3)]
                for _ in range(n_rows)]
        text = io.StringIO()
        writer = csv.writer(text, lineterminator=end, quoting=csv.QUOTE_ALL if name == "b.csv" else csv.QUOTE_MINIMAL)
        writer.writerows([["x", "y", "z"], *rows])
        (folder / name).write_bytes(text.getvalue().encode())
        want += rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = read_csv_records(spark, str(folder))
        got = [[v or "" for v in r] for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found.columns == ["x", "y", "z"] and sorted(got) == sorted(want)
