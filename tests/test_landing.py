"""Landing on archives built by the test: unpack, inspect, outcomes, ordered create-only writes."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import zipfile

from pyspark.sql import functions as F

from vintagekit.sources import landing

HEADER = "REF_DATE,GEO,DGUID,VALUE\r\n"


def zip_of(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


# Made-up archives for the test: place names and values are invented.
GOOD = (HEADER + "2025,Nordhaven,2021S0503998,1\r\n").encode()
QUOTED = (HEADER + '2025,"Brûlé, ""Old"" town\nNorth",2021S0503998,1\r\n2024,X,2021S0503998,2\r\n').encode()
ARCHIVES = {
    1: zip_of({"88120734.csv": GOOD, "88120734_MetaData.csv": b"meta"}),
    2: zip_of({"88120734.csv": HEADER.replace(",VALUE", "").encode() + b"2025,T,D\r\n"}),
    3: b"",
    4: zip_of({"88120734.csv": GOOD})[:40],
    5: zip_of({"a_MetaData.csv": b"x", "readme.txt": b"y"}),
    6: zip_of({"one.csv": GOOD, "two.csv": GOOD}),
    7: zip_of({"sub/": b"", "sub/DATA.CSV": b"\xef\xbb\xbf" + QUOTED}),
    8: zip_of({"88120734.csv": HEADER.encode()}),
    9: zip_of({"88120734.csv": b""}),
    10: zip_of({"88120734.csv": GOOD, "88120734_MetaData.csv": b"meta"}),
    11: zip_of({"88120734.csv": (HEADER + "2025,A,B,1\r\n\r\n2024,A,B,2\r\n").encode()}),
}


def downloads_df(spark):
    t0 = dt.datetime(2026, 9, 2, 7, 45, 0)
    rows = [(i, "88-12-0734-01", "https://example.test/t.zip", "Tue, 03 Mar 2026 09:12:05 GMT", t0, c)
            for i, c in ARCHIVES.items()]
    return spark.createDataFrame(rows, "download_id bigint, table_id string, source_url string, "
                                       "last_modified string, fetched_at timestamp, content binary")


def datasets_df(spark):
    return spark.createDataFrame([("88-12-0734-01", "Labour", "labour_market")], "table_id string, title string, "
                                                                                  "subject string")


def test_unpack_and_inspect(spark):
    scanned = {r.download_id: r for r in landing.scan_archives(downloads_df(spark)).collect()}
    errors = {i: r.error for i, r in scanned.items()}
    assert errors == {1: None, 2: None, 3: "EMPTY", 4: "BAD_ZIP", 5: "NO_DATA_CSV", 6: "MULTIPLE_DATA_CSV",
                      7: None, 8: None, 9: None, 10: None, 11: None}
    assert scanned[1].member_sha256 == hashlib.sha256(GOOD).hexdigest()
    assert scanned[1].member_size_bytes == len(GOOD)
    assert scanned[7].member_name == "sub/DATA.CSV"
    inspected = {r.download_id: r for r in landing.inspect_extracts(landing.scan_archives(downloads_df(spark))).collect()}
    assert inspected[1].record_count == 1 and inspected[1].error is None and inspected[1].missing_columns == []
    assert inspected[2].error == "MISSING_COLUMNS" and inspected[2].missing_columns == ["VALUE"]
    assert inspected[7].header == ["REF_DATE", "GEO", "DGUID", "VALUE"] and inspected[7].record_count == 2
    assert inspected[8].error == "NO_RECORDS"
    assert inspected[9].error == "EMPTY_CSV"
    assert inspected[11].record_count == 3


def test_manifest_round_trip(spark):
    d = downloads_df(spark)
    outcomes = landing.landing_outcomes(landing.content_address(d, datasets_df(spark)), landing.scan_archives(d))
    m = landing.build_manifests(outcomes, d, datasets_df(spark))
    files = m.select(F.col("manifest_path").alias("path"), "body", F.current_timestamp().alias("modification_time"))
    v = landing.validate_manifests(files)
    assert all(r.is_valid for r in v.collect())
    rows = {r.batch_id: r for r in landing.manifest_control_rows(v).collect()}
    one = rows[outcomes.filter("download_id = 1").first().batch_id]
    assert one.source_record_count == "1" and one.subject == "labour_market"
    assert one.source_last_modified_utc == "2026-03-03T09:12:05+00:00"
    assert one.ingested_at_utc == "2026-09-02T07:45:00+00:00"


def test_validate_manifest_failures(spark):
    good = ('{"batch_id": "88120734-%s", "data_csv": {"media_type": "text/csv", "path": "p", "role": "data_csv", '
            '"sha256": "%s", "size_bytes": 5}, "product_id": "88120734", "schema_version": "1.0", '
            '"source_archive": {"media_type": "application/zip", "path": "q", "role": "source_archive", '
            '"sha256": "%s", "size_bytes": 9}, "source_record_count": 3, "status": "READY"}')
    h = "ab" * 32
    rows = [
        ("stats/t/batch_id=88120734-%s/manifest.json" % h[:16], good % (h[:16], h, h)),
        ("stats/t/batch_id=88120734-%s/manifest.json" % h[:16], (good % (h[:16], h, h)).replace("READY", "PENDING")),
        ("stats/t/batch_id=88120734-%s/manifest.json" % h[:16], (good % (h[:16], h, h)).replace('"size_bytes": 5',
                                                                                                '"size_bytes": 0')),
        ("stats/t/batch_id=88120734-%s/manifest.json" % h[:16], (good % (h[:16], h, h))[:50]),
        ("stats/t/batch_id=88120734-ffffffffffffffff/manifest.json", good % (h[:16], h, h)),
        ("stats/t/batch_id=88120734-%s/manifest.json" % h[:16], (good % (h[:16], h, h)).replace('"role": "data_csv"',
                                                                                                '"role": "x"')),
    ]
    df = spark.createDataFrame(rows, "path string, body string")
    got = [r.failures for r in landing.validate_manifests(df).collect()]
    assert got == [[], ["STATUS"], ["SIZE"], ["UNPARSEABLE"], ["BATCH_MISMATCH"], ["ROLE"]]


def test_only_a_whole_json_object_is_a_manifest(spark):
    # Made-up manifest bodies.
    bodies = {"{}": True, '\n {"a": {"b": [1]}}\n': True, '{"a": 1} junk': False, '{"a": 1}{"a": 2}': False, '{"a": 1},{"a": 2}': False, '{"a": 1}]': False,
              '{"a": 1}}': False, '{"a": 1},"b":{"c":1}': False, "[]": False, "null": False, "7": False, "": False, None: False, '{"a": ': False}
    rows = spark.createDataFrame([(b, i) for i, b in enumerate(bodies)], "body string, i int")
    got = {r.body: r.ok for r in rows.select("body", landing.is_json_object(F.col("body")).alias("ok")).collect()}
    assert got == bodies


def test_a_wrong_number_fails_its_own_rule_only(spark):
    d = downloads_df(spark).where("download_id = 1")
    outcomes = landing.landing_outcomes(landing.content_address(d, datasets_df(spark)), landing.scan_archives(d))
    good = landing.build_manifests(outcomes, d, datasets_df(spark)).select(F.col("manifest_path").alias("path"), "body")
    for text, failures in (('"many"', ["RECORD_COUNT"]), ("-1", ["RECORD_COUNT"]), ("12", [])):
        changed = good.withColumn("body", F.regexp_replace("body", '"source_record_count":1', f'"source_record_count":{text}'))
        assert landing.validate_manifests(changed).first().failures == failures


def test_marker_of_a_resumed_batch_repeats_the_stored_manifest(spark, scratch):
    one = downloads_df(spark).where("download_id = 1")
    landing.land(one, datasets_df(spark), scratch).count()
    [marker] = [os.path.join(d, f) for d, _, files in os.walk(scratch) for f in files if f == landing.MARKER_NAME]
    with open(marker) as f:
        first = f.read()
    os.remove(marker)  # as if the landing had stopped before its marker
    later = one.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    landing.land(later, datasets_df(spark), scratch).count()
    with open(marker) as f:
        assert f.read() == first
