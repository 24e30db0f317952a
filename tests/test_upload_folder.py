"""CSV files in an upload folder, made up for the test."""

import datetime as dt

from fxrates.plans.uploads import load_upload_folder

UPLOADS = "upload_id bigint, file_name string, received_at timestamp"
HEADER = "﻿Date,base_currency,target_currency,rate\n"


def _file(folder, upload_id, text):
    target = folder / f"upload_id={upload_id}"
    target.mkdir(parents=True)
    (target / "sent.csv").write_bytes(text.encode())


def test_later_version_replaces_earlier_one(spark, tmp_path):
    folder, root = tmp_path / "landing", str(tmp_path / "table")
    day = dt.datetime(2025, 1, 1)
    _file(folder, 1, HEADER + "2025-01-02,EUR,SEK,11.0\n2025-01-02,EUR,SEK,11.0\n\n2025-01-02,EUR,NOK,x\n")
    _file(folder, 2, HEADER + "2025-01-02,EUR,DKK,7.4\n2025-01-02,EUR,CZK,25.0\r\n")
    uploads = [(1, "a.csv", day), (2, "b.csv", day)]
    got = load_upload_folder(spark, str(folder), spark.createDataFrame(uploads, UPLOADS), root).collect()
    assert sorted((r.file_name, r.target_currency, r.rate) for r in got) == [
        ("a.csv", "SEK", 11.0), ("a.csv", "SEK", 11.0), ("b.csv", "DKK", 7.4)]
    rejects = spark.read.parquet(f"{root}/quarantine").collect()
    assert {(r.file_name, r.reason) for r in rejects} == {("a.csv", "bad_rate"), ("b.csv", "bad_rate")}

    again = load_upload_folder(spark, str(folder), spark.createDataFrame(uploads, UPLOADS), root)
    assert again.count() == 3

    # The new version holds no valid line, and still the old one no longer counts.
    _file(folder, 3, HEADER + "nothing\n")
    uploads.append((3, "a.csv", day + dt.timedelta(days=1)))
    newest = load_upload_folder(spark, str(folder), spark.createDataFrame(uploads, UPLOADS), root).collect()
    assert [(r.file_name, r.target_currency) for r in newest] == [("b.csv", "DKK")]
