"""Written outputs have the promised shape on disk."""

import glob
import os

from gustline.plans import raw_processing
from gustline.plans.store import Store


def test_headerless_export_has_26_columns_and_no_header(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    table = raw_processing.headerless_export(spark, tables_dir, 2024)
    path = Store.for_tables(spark, tables_dir).path("hourly_headerless")
    files = sorted(glob.glob(os.path.join(path, "file_year=2024", "part-*.csv")))
    lines = [line.rstrip("\n") for f in files for line in open(f) if line.strip()]
    assert len(lines) == table.count()
    assert all(len(line.split(",")) == 26 for line in lines)
    assert not lines[0].startswith("sta")
    first = lines[0].split(",")
    assert int(first[1]) == 2024
