"""Text inputs: point files numbered in file order and failing on bad lines; item lines from streams."""

import pytest

from rarity.sources.text import parse_item_lines, read_points


def test_read_points_in_file_order(spark, tmp_path):
    folder = tmp_path / "pts"
    folder.mkdir()
    (folder / "a.txt").write_text("0.4,0.9\n0.5, 4.1\n 1e1 ,-2.5\r\n")
    (folder / "b.txt").write_text("3,4\n3,4")
    got = [tuple(r) for r in read_points(spark, str(folder)).orderBy("id").collect()]
    assert got == [(0, 0.4, 0.9), (1, 0.5, 4.1), (2, 10.0, -2.5), (3, 3.0, 4.0), (4, 3.0, 4.0)]


@pytest.mark.parametrize("bad", ["", "1", "1,", "1,2,3", "a,2", "nan,1", "1e999,2"])
def test_read_points_fails_on_a_malformed_line(spark, tmp_path, bad):
    path = tmp_path / "p.txt"
    path.write_text(f"1,2\n{bad}\n3,4\n")
    with pytest.raises(Exception, match="malformed point line"):
        read_points(spark, str(path)).collect()


def test_item_lines_from_a_stream(spark, tmp_path):
    folder = tmp_path / "items"
    folder.mkdir()
    (folder / "x.txt").write_text("7\n +12\n\nx7\n99999999999999999999\n-3\n")
    stream = spark.readStream.text(str(folder))
    query = parse_item_lines(stream).writeStream.format("memory").queryName("item_lines").start()
    query.processAllAvailable()
    query.stop()
    got = {r["value"]: (r["item"], r["reason"]) for r in spark.sql("SELECT * FROM item_lines").collect()}
    assert got["7"] == (7, None) and got[" +12"] == (12, None) and got["-3"] == (-3, None)
    assert got[""] == (None, "blank") and got["x7"] == (None, "syntax")
    assert got["99999999999999999999"] == (None, "overflow")


def test_read_points_fails_whichever_columns_are_read(spark, tmp_path):
    path = tmp_path / "p.txt"
    path.write_text("1,2\nbad\n")
    for read in (lambda p: p.count(), lambda p: p.select("id", "y").collect()):
        with pytest.raises(Exception, match="malformed point line"):
            read(read_points(spark, str(path)))
