"""Round trips of the raw-delivery readers and the partitioned stores, on files written here."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pandas as pd
from airgrid.sources.files import CSV_HEADERS, scan_hourly_csv, scan_zipped_csv


def _rows() -> pd.DataFrame:
    # Made-up readings of one invented site.
    base = {h: "" for h in CSV_HEADERS}
    rows = []
    for hour, value in ((5, "10.5"), (6, "x"), (7, "")):
        r = dict(base)
        r.update({"State Name": "Quellan", "County Name": "Nym", "Site Num": "540", "POC": "1",
                  "Parameter Name": "Ozone", "Date Local": "2014-03-01", "Time Local": f"{hour:02d}:00",
                  "Sample Measurement": value, "Date of Last Change": "2015-01-01"})
        rows.append(r)
    return pd.DataFrame(rows)


def test_csv_and_zip_scans_agree(spark):
    folder = tempfile.mkdtemp(prefix="airgrid-raw-")
    csv_path = os.path.join(folder, "hourly_44201_2014.csv")
    _rows().to_csv(csv_path, index=False)
    zip_path = os.path.join(folder, "hourly_44201_2014.zip")
    with zipfile.ZipFile(zip_path, "w") as z:
        z.write(csv_path, "hourly_44201_2014.csv")
    a = scan_hourly_csv(spark, csv_path)
    b = scan_zipped_csv(spark, zip_path)
    assert a.columns == b.columns
    got = sorted(tuple(r) for r in a.select("time_local", "sample_measurement", "site_num", "source_file").collect())
    assert got == sorted(tuple(r) for r in b.select("time_local", "sample_measurement", "site_num", "source_file").collect())
    assert [r[1] for r in got] == [10.5, None, None] and got[0][3] == "hourly_44201_2014.csv"
