"""Count files load whole or not at all.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from dyadflow.operators.count_files import load_count_files
from dyadflow.session import new_table_name

DAY = dt.date(1995, 1, 1)


def test_every_line_is_kept(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1995-01,Kesh  North, B ,010,3\n1995-01,A,B,,1\nFile count,7\n1995-01,A,B,,1\n")
    (tmp_path / "b.txt").write_text("1995-01 ,,\t,1,2 3 ,12\n File count,B,C,D,1\n".replace(" File count", "1995-01,File count"))
    name = new_table_name("counts")
    load_count_files(spark, str(tmp_path), name, str(tmp_path / "_table"))
    got = sorted(tuple(r) for r in spark.sql(f"SELECT * FROM {name}").collect())
    assert got == sorted([
        (DAY, "Kesh  North", "B", "010", 3), (DAY, "A", "B", "", 1), (DAY, "A", "B", "", 1), (DAY, "", "", "1,2 3", 12), (DAY, "File count", "B", "C,D", 1),
    ])
    with pytest.raises(ValueError, match="exists"):
        load_count_files(spark, str(tmp_path), name)


@pytest.mark.parametrize("line", ["1995-13,A,B,010,3", "1995-01,A,B,3", "1995-01,A,B,010,3.5", "1995-01,A,B,010,", "", "1995-01,A,B,010,99999999999999999999", "File count"])
def test_one_malformed_line_leaves_no_table(spark, tmp_path, line):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.txt").write_text("1995-01,A,B,010,3\n" * 50)
    (tmp_path / "in" / "bad.txt").write_text(f"1995-01,A,B,010,3\n{line}\n")
    name, location = new_table_name("counts"), tmp_path / "table"
    if line == "File count":
        assert load_count_files(spark, str(tmp_path / "in"), name, str(location)).count() == 51
        return
    with pytest.raises(Exception, match="malformed count line"):
        load_count_files(spark, str(tmp_path / "in"), name, str(location))
    assert not spark.catalog.tableExists(name) and not list(location.glob("*.parquet"))
    (tmp_path / "in" / "bad.txt").unlink()
    assert load_count_files(spark, str(tmp_path / "in"), name, str(location)).count() == 50
