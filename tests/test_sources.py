"""Zip archives and unpacked files read back into landed lines."""

import datetime as dt
import os
import tempfile
import zipfile

from streetlens.plans.street_ingest import ingest, select_last_months
from streetlens.session import fresh_dir
from streetlens.sinks.store import Store
from streetlens.sources.archives import read_archives, read_street_files

HEADER = "Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name,Crime type,Last outcome category,Context"
# made-up monthly files
JAN = "﻿" + HEADER + "\r\n,2024-01,F,F,-5.93,54.6,On or near Mill Lane,,,Burglary,,\r\n\r\n,2024-01,F,F,west,54.6,x,,,Robbery,,\n"
DEC = HEADER + "\n,2023-12,F,F,-5.93,54.6,On or near Mill Lane,,,Drugs,,\n"


def make_archive(folder: str) -> str:
    path = os.path.join(folder, "street-archive-1.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("2024-01/2024-01-northern-ireland-street.csv", JAN)
        zf.writestr("2024-02/2024-02-northern-ireland-street.csv", HEADER + "\n")
        zf.writestr("2024-02/", "")
        zf.writestr("2024-01/2024-01-other-force-street.csv", HEADER + "\n")
        zf.writestr("2023-12-northern-ireland-street.csv", DEC)
    return path


def test_read_archives(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    make_archive(folder)
    lines = read_archives(spark, folder)
    rows = lines.collect()
    members = {r["member"] for r in rows}
    assert "2024-01/2024-01-other-force-street.csv" in members and "2024-02/" in members
    jan = sorted((r["line_no"], r["line"]) for r in rows if r["member"].startswith("2024-01/2024-01-northern"))
    assert [n for n, _ in jan] == [0, 1, 2, 3]
    assert jan[1][1].endswith("\r") and jan[2][1] == "\r"
    assert [r[0] for r in select_last_months(lines, 24).orderBy("source_month").collect()] == ["2023-12", "2024-01", "2024-02"]
    out = ingest(lines, Store(fresh_dir(spark, "zip")), 24, scraped_at=dt.datetime(2024, 3, 1))
    assert sorted(r["category"] for r in out.collect()) == ["burglary", "drugs"]


def test_read_street_files(spark):
    folder = tempfile.mkdtemp(prefix="unpacked-")
    os.makedirs(os.path.join(folder, "2024-01"))
    with open(os.path.join(folder, "2024-01", "2024-01-northern-ireland-street.csv"), "w", newline="") as fh:
        fh.write(JAN)
    with open(os.path.join(folder, "2023-12-northern-ireland-street.csv"), "w", newline="") as fh:
        fh.write(DEC)
    lines = read_street_files(spark, folder, "-northern-ireland-street.csv")
    got = sorted((r["member"], r["line_no"]) for r in lines.collect())
    assert got == [("2023-12-northern-ireland-street.csv", 0), ("2023-12-northern-ireland-street.csv", 1),
                   ("2024-01/2024-01-northern-ireland-street.csv", 0), ("2024-01/2024-01-northern-ireland-street.csv", 1),
                   ("2024-01/2024-01-northern-ireland-street.csv", 2), ("2024-01/2024-01-northern-ireland-street.csv", 3)]
