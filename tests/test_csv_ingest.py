"""CSV sets with text that needs quotes, and damaged records, all made up for the test."""

from __future__ import annotations

import pathlib
import tempfile

from pyspark.sql.types import StructType

from courtvalue.sources.csv_ingest import load_csv_set

HEADER = "id,name,n\n"


def test_typed_and_rejected_records(spark):
    folder = pathlib.Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "in").mkdir()
    (folder / "in" / "a.csv").write_text(HEADER + '1," a ""b"", \\ é\nc ",5\n2,x,n/a\n', encoding="utf-8")
    (folder / "in" / "b.csv").write_text(HEADER + "3, y ,\n4,z\n", encoding="utf-8")
    rows = load_csv_set(spark, str(folder / "in"), StructType.fromDDL("id long, name string, n int"), str(folder / "out"))
    good = {r.id: (r.name, r.n) for r in rows.where("rejected = 0").collect()}
    assert good == {1: (' a "b", \\ é\nc ', 5), 3: (" y ", None)}
    bad = {r.id: (r.record, r.file[-5:]) for r in rows.where("rejected = 1").collect()}
    assert bad == {2: ("2,x,n/a", "a.csv"), 4: ("4,z", "b.csv")}
