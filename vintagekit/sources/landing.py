"""Landing fetched archives under content-addressed batch IDs.

A fetched ZIP becomes a batch: its ID is the product ID plus the first 16 hex digits of
the archive's SHA-256, so identical bytes fetched again map to the same batch and are
skipped. The archive is unpacked and inspected on the executors (one pass, members read
as streams in 1 MiB chunks); manifests and markers are computed as Spark columns; files
are written create-only, data and manifest before the marker, so a reader never sees a
marker for an incomplete batch and an interrupted landing resumes.
"""

from __future__ import annotations

import csv
import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.functions import parse_http_date
from vintagekit.operators.control import SHA256_PATTERN, landing_dir
from vintagekit.sources.files import existing_files, file_digests, read_files, write_archives, write_files

REQUIRED_COLUMNS = ("DGUID", "GEO", "REF_DATE", "VALUE")
CHUNK = 1 << 20
MARKER_NAME = "_READY.csv"


# --------------------------------------------------------------------------------------
# Content addressing


def product_id(table_id: Column) -> Column:
    return F.substring(F.regexp_replace(table_id, "-", ""), 1, 8)


def content_address(downloads: DataFrame, datasets: DataFrame, prefix: str = "stats/") -> DataFrame:
    """Hash and size each archive; derive batch ID and the four landing paths."""
    known = F.broadcast(datasets.select(F.col("table_id").alias("_known")).distinct())
    d = downloads.join(known, downloads["table_id"] == known["_known"], "left")
    sha = F.sha2(F.col("content"), 256)
    size = F.octet_length("content").cast("bigint")
    rejected = (size == 0) | F.col("_known").isNull()
    batch = F.when(~rejected, F.concat(product_id(F.col("table_id")), F.lit("-"), F.substring(sha, 1, 16)))
    folder = landing_dir(F.col("table_id"), batch, prefix)
    out = d.select("download_id", "table_id", sha.alias("archive_sha256"), size.alias("size_bytes"),
                   batch.alias("batch_id"),
                   F.concat(folder, F.lit("source.zip")).alias("archive_path"),
                   F.concat(folder, F.lit("data.csv")).alias("data_path"),
                   F.concat(folder, F.lit("manifest.json")).alias("manifest_path"),
                   F.concat(folder, F.lit(MARKER_NAME)).alias("marker_path"),
                   rejected.alias("rejected"))
    return out


def parse_last_modified(downloads: DataFrame) -> DataFrame:
    """HTTP Last-Modified header to a UTC instant; release time falls back to the fetch time."""
    utc = parse_http_date("last_modified")
    return downloads.select("download_id", utc.alias("last_modified_utc"),
                            F.coalesce(utc, F.col("fetched_at")).alias("release_ts"))


# --------------------------------------------------------------------------------------
# Unpack and inspect (executor side)

ARCHIVE_SCHEMA = (
    "download_id bigint, member_name string, member_size_bytes bigint, member_sha256 string, error string, "
    "header array<string>, record_count bigint, csv_error string"
)


def _candidates(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    out = []
    for info in zf.infolist():
        if info.is_dir():
            continue
        base = info.filename.rsplit("/", 1)[-1].lower()
        if base.endswith(".csv") and "metadata" not in base:
            out.append(info)
    return out


def _inspect_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str, list | None, int | None, str | None]:
    """SHA-256 of the raw member bytes, header and record count, read in one stream."""
    csv.field_size_limit(2**31 - 1)
    digest = hashlib.sha256()
    total = 0

    class Tee(io.RawIOBase):
        def __init__(self, raw):
            self.raw = raw

        def readable(self):
            return True

        def readinto(self, b):
            chunk = self.raw.read(min(len(b), CHUNK))
            n = len(chunk)
            b[:n] = chunk
            digest.update(chunk)
            nonlocal total
            total += n
            return n

    with zf.open(info) as member:
        text = io.TextIOWrapper(io.BufferedReader(Tee(member), CHUNK), encoding="utf-8-sig", errors="replace",
                                newline="")
        reader = csv.reader(text)
        header = next(reader, None)
        records = sum(1 for _ in reader)
        text.read()
    if total == 0:
        return digest.hexdigest(), None, 0, "EMPTY_CSV"
    if not header:
        return digest.hexdigest(), None, 0, "NO_HEADER"
    missing = sorted(set(REQUIRED_COLUMNS) - set(header))
    if missing:
        return digest.hexdigest(), header, records, "MISSING_COLUMNS"
    if records == 0:
        return digest.hexdigest(), header, records, "NO_RECORDS"
    return digest.hexdigest(), header, records, None


def _scan_archive(download_id: int, content: bytes | None) -> dict:
    row = dict(download_id=download_id, member_name=None, member_size_bytes=None, member_sha256=None,
               error=None, header=None, record_count=None, csv_error=None)
    if not content:
        row["error"] = "EMPTY"
        return row
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        cands = _candidates(zf)
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        row["error"] = "BAD_ZIP"
        return row
    if not cands:
        row["error"] = "NO_DATA_CSV"
        return row
    if len(cands) > 1:
        row["error"] = "MULTIPLE_DATA_CSV"
        return row
    info = cands[0]
    try:
        sha, header, records, csv_error = _inspect_member(zf, info)
    except (zipfile.BadZipFile, OSError, ValueError, EOFError, zlib.error, RuntimeError, csv.Error):
        # RuntimeError: an encrypted member or an unknown compression.
        row["error"] = "BAD_ZIP"
        return row
    row.update(member_name=info.filename, member_size_bytes=info.file_size, member_sha256=sha, header=header,
               record_count=records, csv_error=csv_error)
    return row


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [_scan_archive(int(i), c) for i, c in zip(pdf["download_id"], pdf["content"])]
        yield pd.DataFrame(rows, columns=[f.split(" ")[0] for f in ARCHIVE_SCHEMA.split(", ")])


def scan_archives(downloads: DataFrame) -> DataFrame:
    """One row per download: the picked member, its hash and size, header and record count.

    Runs as ``mapInPandas``: each task opens its archives with ``zipfile`` and streams the
    member once, hashing and counting CSV records (quoted newlines stay inside a record)
    in the same pass. Errors become values, so one bad archive never fails the job.
    """
    return downloads.select("download_id", "content").mapInPandas(_scan_batches, ARCHIVE_SCHEMA)


def unpack_archives(scanned: DataFrame) -> DataFrame:
    return scanned.select("download_id", "member_name", "member_size_bytes", "member_sha256", "error")


def inspect_extracts(scanned: DataFrame) -> DataFrame:
    """Header, record count, missing required columns and the first applicable error."""
    picked = scanned.filter(F.col("error").isNull())
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.array_sort(F.array_except(required, F.coalesce(F.col("header"), F.array().cast("array<string>"))))
    return picked.select("download_id", "header", "record_count", missing.alias("missing_columns"),
                         F.col("csv_error").alias("error"))


# --------------------------------------------------------------------------------------
# Outcomes, manifests and markers


def landing_outcomes(addressed: DataFrame, scanned: DataFrame) -> DataFrame:
    """REJECTED, SKIPPED (an earlier download has the batch) or CREATED, per download."""
    j = addressed.join(scanned, "download_id", "inner")
    bad = F.col("rejected") | F.col("error").isNotNull() | F.col("csv_error").isNotNull()
    ok = j.withColumn("_bad", bad)
    first = (ok.filter(~F.col("_bad")).groupBy("batch_id")
             .agg(F.min("download_id").alias("_first")))
    j2 = ok.join(first, "batch_id", "left")
    outcome = (F.when(F.col("_bad"), F.lit("REJECTED"))
               .when(F.col("download_id") == F.col("_first"), F.lit("CREATED"))
               .otherwise(F.lit("SKIPPED")))
    return j2.select(
        "download_id", "table_id",
        F.when(~F.col("_bad"), F.col("batch_id")).alias("batch_id"), outcome.alias("outcome"),
        "archive_sha256", F.col("size_bytes").alias("archive_size_bytes"),
        F.when(~F.col("_bad"), F.col("member_sha256")).alias("csv_sha256"),
        F.when(~F.col("_bad"), F.col("record_count")).alias("record_count"),
        "archive_path", "data_path", "manifest_path", "marker_path", "member_name", "member_size_bytes", "header")


ARTIFACT = "struct<role:string,path:string,media_type:string,sha256:string,size_bytes:bigint>"


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a UTC instant, with microseconds only when present."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(frac)


def build_manifests(outcomes: DataFrame, downloads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Version 1.0 manifest of each CREATED batch, as columns and as JSON text (sorted keys)."""
    created = outcomes.filter(F.col("outcome") == "CREATED")
    times = parse_last_modified(downloads)
    meta = downloads.select("download_id", "source_url", "last_modified", "fetched_at")
    subjects = F.broadcast(datasets.select("table_id", "subject"))
    j = created.join(meta, "download_id").join(times, "download_id").join(subjects, "table_id", "left")
    archive = F.struct(F.lit("source_archive").alias("role"), F.col("archive_path").alias("path"),
                       F.lit("application/zip").alias("media_type"), F.col("archive_sha256").alias("sha256"),
                       F.col("archive_size_bytes").alias("size_bytes"))
    data = F.struct(F.lit("data_csv").alias("role"), F.col("data_path").alias("path"),
                    F.lit("text/csv").alias("media_type"), F.col("csv_sha256").alias("sha256"),
                    F.col("member_size_bytes").alias("size_bytes"))
    m = j.select(
        "batch_id", F.lit("1.0").alias("schema_version"), "table_id", product_id(F.col("table_id")).alias("product_id"),
        "subject", "source_url", F.col("last_modified").alias("source_last_modified"),
        F.col("last_modified_utc").alias("source_last_modified_utc"), F.col("fetched_at").alias("ingested_at_utc"),
        archive.alias("source_archive"), data.alias("data_csv"), F.col("record_count").alias("source_record_count"),
        F.col("header").alias("source_columns"), F.lit("READY").alias("status"),
        "manifest_path", "marker_path", "archive_path", "data_path", "download_id")

    def sorted_artifact(c: str) -> Column:
        a = F.col(c)
        return F.struct(a["media_type"].alias("media_type"), a["path"].alias("path"), a["role"].alias("role"),
                        a["sha256"].alias("sha256"), a["size_bytes"].alias("size_bytes"))

    body = F.to_json(F.struct(
        F.col("batch_id"), sorted_artifact("data_csv").alias("data_csv"),
        iso_text(F.col("ingested_at_utc")).alias("ingested_at_utc"), F.col("product_id"),
        F.col("schema_version"), sorted_artifact("source_archive").alias("source_archive"),
        F.col("source_columns"), F.col("source_last_modified"),
        iso_text(F.col("source_last_modified_utc")).alias("source_last_modified_utc"),
        F.col("source_record_count"), F.col("source_url"), F.col("status"), F.col("subject"), F.col("table_id"),
    ), {"ignoreNullFields": "false"})
    return m.withColumn("body", body)


MANIFEST_SCHEMA = (
    "schema_version string, batch_id string, table_id string, product_id string, subject string, "
    "source_url string, source_last_modified string, source_last_modified_utc string, ingested_at_utc string, "
    # Numbers are read as text, so that a wrong one fails its own rule only.
    f"source_archive {ARTIFACT}, data_csv {ARTIFACT}, source_record_count string, "
    "source_columns array<string>, status string"
).replace("bigint", "string")


def parse_manifests(files: DataFrame) -> DataFrame:
    return files.select("path", "body", F.from_json("body", MANIFEST_SCHEMA).alias("m"))


def stored_manifests(outcomes: DataFrame, root: str, prefix: str = "stats/") -> DataFrame:
    """Batch and artifacts as the manifests under ``root`` state them, for the landed batches of ``outcomes``."""
    landed = outcomes.filter(F.col("outcome").isin("CREATED", "SKIPPED"))
    paths = landed.select(F.concat(landing_dir(F.col("table_id"), F.col("batch_id"), prefix), F.lit("manifest.json")).alias("path")).distinct()
    artifact = lambda name: F.col(f"m.{name}").try_cast(ARTIFACT).alias(name)
    return parse_manifests(read_files(paths, root)).select(
        F.regexp_extract("path", r"batch_id=([^/]*)", 1).alias("batch_id"), artifact("source_archive"), artifact("data_csv"))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    The parser stops after the first value, so what follows is checked by enclosing the text: only
    an object with nothing after it fits both an array and an object around it.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>")
    closed = F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), "map<string,map<string,string>>")
    return F.coalesce((F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull() & closed.isNotNull(), F.lit(False))


def validate_manifests(files: DataFrame) -> DataFrame:
    """Shape, status and agreement checks of each landed manifest; sorted failure codes."""
    p = parse_manifests(files)
    m = F.col("m")
    path_batch = F.regexp_extract("path", r"batch_id=([^/]*)", 1)
    path_batch = F.when(F.col("path").contains("batch_id="), path_batch)
    positive = lambda number: number.try_cast("decimal(38,0)") > 0

    def fails(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(True))

    hash_ok = (m["source_archive"]["sha256"].rlike(SHA256_PATTERN) & m["data_csv"]["sha256"].rlike(SHA256_PATTERN))
    size_ok = positive(m["source_archive"]["size_bytes"]) & positive(m["data_csv"]["size_bytes"])
    expected_batch = F.concat(m["product_id"], F.lit("-"), F.substring(m["source_archive"]["sha256"], 1, 16))
    batch_ok = (m["batch_id"] == path_batch) & (m["batch_id"] == expected_batch)
    rules = [
        ("SCHEMA_VERSION", fails(m["schema_version"] != "1.0")),
        ("STATUS", fails(m["status"] != "READY")),
        ("ROLE", fails((m["source_archive"]["role"] != "source_archive") | (m["data_csv"]["role"] != "data_csv"))),
        ("HASH_FORMAT", fails(~hash_ok)),
        ("SIZE", fails(~size_ok)),
        ("RECORD_COUNT", fails(~positive(m["source_record_count"]))),
        ("BATCH_MISMATCH", fails(~batch_ok)),
    ]
    codes = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull()))
    failures = F.when(is_json_object(F.col("body")), codes).otherwise(F.array(F.lit("UNPARSEABLE")))
    return p.select("path", "body", path_batch.alias("path_batch_id"), (F.size(failures) == 0).alias("is_valid"),
                    failures.alias("failures"), "m")


def manifest_control_rows(validated: DataFrame) -> DataFrame:
    """The eleven-field marker row of each valid manifest, as text."""
    v = validated.filter("is_valid")
    m = F.col("m")
    return v.select(
        m["table_id"].alias("table_id"), m["batch_id"].alias("batch_id"), m["subject"].alias("subject"),
        m["source_url"].alias("source_url"), m["source_last_modified_utc"].alias("source_last_modified_utc"),
        m["ingested_at_utc"].alias("ingested_at_utc"),
        m["source_archive"]["sha256"].alias("source_archive_sha256"),
        m["data_csv"]["sha256"].alias("data_csv_sha256"),
        m["source_record_count"].cast("decimal(38,0)").cast("string").alias("source_record_count"),
        m["data_csv"]["path"].alias("data_path"), F.col("path").alias("manifest_path"))


CONTROL_TEXT_FIELDS = ("table_id", "batch_id", "subject", "source_url", "source_last_modified_utc",
                       "ingested_at_utc", "source_archive_sha256", "data_csv_sha256", "source_record_count",
                       "data_path", "manifest_path")

CSV_WRITE_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}


def marker_text(df: DataFrame) -> Column:
    """Header line plus the row, in the landing CSV dialect (null written empty)."""
    header = ",".join(CONTROL_TEXT_FIELDS)
    row = F.to_csv(F.struct(*[F.col(c) for c in CONTROL_TEXT_FIELDS]), CSV_WRITE_OPTIONS)
    return F.concat(F.lit(header + "\n"), row, F.lit("\n"))


def write_manifests(manifests: DataFrame, root: str) -> DataFrame:
    """Writes each ``body`` at ``root/<manifest_path>``; create-only."""
    return write_files(manifests.select(F.col("manifest_path").alias("path"), F.encode("body", "UTF-8").alias("bytes")), root)


def write_markers(rows: DataFrame, root: str, path_col: str = "marker_path") -> DataFrame:
    """Writes each row as a one-row marker CSV at ``root/<path_col>``; create-only."""
    files = rows.select(F.col(path_col).alias("path"), F.encode(marker_text(rows), "UTF-8").alias("bytes"))
    return write_files(files, root)


# --------------------------------------------------------------------------------------
# Audit of landed objects


def audit_artifacts(spark, root: str, manifests: DataFrame) -> DataFrame:
    """Compares landed archives and data files with their manifest's hash and size.

    ``manifests`` has ``batch_id``, ``source_archive`` and ``data_csv`` artifact structs.
    Each expected file is read once, in small parts: ``OK``, ``MISMATCH`` or ``MISSING``.
    """
    expected = manifests.select("batch_id", F.inline(F.array(F.col("source_archive"), F.col("data_csv"))))
    paths = expected.select("path").where(F.col("path").isNotNull()).distinct()
    # As many partitions as the cluster has cores, or more: reading takes the time, not the few rows.
    spread = paths.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    j = expected.join(file_digests(spread, root), "path", "left")
    status = (F.when(F.col("actual_sha256").isNull(), F.lit("MISSING"))
              .when((F.col("actual_sha256") == F.col("sha256")) & (F.col("actual_size_bytes") == F.col("size_bytes")),
                    F.lit("OK"))
              .otherwise(F.lit("MISMATCH")))
    return j.select("batch_id", "role", "path", F.col("sha256").alias("expected_sha256"),
                    F.col("size_bytes").alias("expected_size_bytes"), "actual_sha256", "actual_size_bytes",
                    status.alias("status"))


# --------------------------------------------------------------------------------------
# The landing job


def land(downloads: DataFrame, datasets: DataFrame, root: str, prefix: str = "stats/") -> DataFrame:
    """Lands every download under ``root``; returns one outcome row per download.

    CREATED batches are written as archive, data CSV and manifest, then the marker. An object that
    already exists is never overwritten: a partial batch resumes and keeps the manifest it first
    wrote, and a complete one is SKIPPED. Where a landed file differs from the download, or the
    manifest doesn't describe it, the outcome is INTEGRITY_ERROR, ``differing_files`` names the
    files with their expected and found hashes, and no marker is written.
    """
    addressed = content_address(downloads, datasets, prefix)
    scanned = scan_archives(downloads).checkpoint()
    outcomes = landing_outcomes(addressed, scanned)
    landed = existing_files(outcomes.filter(F.col("outcome") == "CREATED").select(F.col("marker_path").alias("path")), root)
    outcomes = (outcomes.join(landed.withColumnRenamed("path", "marker_path"), "marker_path", "left")
                .withColumn("ready", F.coalesce("exists", F.lit(False))).drop("exists")).checkpoint()
    new = outcomes.filter((F.col("outcome") == "CREATED") & ~F.col("ready"))
    manifests = build_manifests(outcomes, downloads, datasets).checkpoint()

    written = write_archives(downloads.select("download_id", "content").join(new, "download_id").select(
        "batch_id", "content", "member_name", "archive_path", "data_path", "archive_sha256", "csv_sha256"), root).checkpoint()
    write_manifests(manifests.join(new.select("batch_id"), "batch_id", "left_semi"), root).count()
    # The stored manifest counts: a resumed batch keeps its first one, and the marker repeats what it says.
    stored = validate_manifests(read_files(manifests.select(F.col("manifest_path").alias("path")), root)).checkpoint()
    wrong = _differing_manifests(stored, manifests)
    differing = written.where("found_sha256 <> expected_sha256").unionByName(wrong).groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("path", "expected_sha256", "found_sha256"))).alias("differing_files")).checkpoint()

    marker = F.regexp_replace("manifest_path", r"manifest\.json$", MARKER_NAME)
    complete = new.select("batch_id").join(differing, "batch_id", "left_anti")
    write_markers(manifest_control_rows(stored).join(complete, "batch_id", "left_semi").withColumn("marker_path", marker), root).count()
    created = F.col("outcome") == "CREATED"
    outcome = (F.when(created & F.col("differing_files").isNotNull(), F.lit("INTEGRITY_ERROR"))
               .when(created & F.col("ready"), F.lit("SKIPPED")).otherwise(F.col("outcome")))
    return outcomes.join(differing, "batch_id", "left").select(
        "download_id", "table_id", "batch_id", outcome.alias("outcome"), "archive_sha256", "archive_size_bytes", "csv_sha256",
        "record_count", F.when(outcome == "INTEGRITY_ERROR", F.col("differing_files")).alias("differing_files"))


def _differing_manifests(stored: DataFrame, manifests: DataFrame) -> DataFrame:
    """Stored manifests that are invalid or describe other files than those of ``manifests``."""
    m = F.col("m")
    same = (F.col("is_valid") & (m["batch_id"] == F.col("batch_id")) & (m["source_archive"]["sha256"] == F.col("source_archive.sha256"))
            & (m["data_csv"]["sha256"] == F.col("data_csv.sha256")))
    expected = manifests.select("batch_id", "source_archive", "data_csv", F.col("manifest_path").alias("path"), F.sha2("body", 256).alias("expected_sha256"))
    return stored.select("path", "is_valid", "m", F.sha2("body", 256).alias("found_sha256")).join(expected, "path").where(
        ~F.coalesce(same, F.lit(False))).select("batch_id", "path", "expected_sha256", "found_sha256")
