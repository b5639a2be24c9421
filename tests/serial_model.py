"""A plain-Python, one-batch-at-a-time model of the processing rules, for tests.

It walks the runs in order and the batches of each run in release order, exactly as the
rules are stated, keeping the ledger, the current rows and the logs in dictionaries. The
Spark pass must produce the same results.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

POP = "71-10-0930-01"
LAB = "36-10-0521-01"
METRICS = ("Population", "Labour force", "Employment", "Unemployment", "Unemployment rate",
           "Participation rate", "Employment rate")
FIELDS = ("table_id", "batch_id", "subject", "source_url", "source_last_modified_utc", "ingested_at_utc",
          "source_archive_sha256", "data_csv_sha256", "source_record_count", "data_path", "manifest_path")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?")
NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def parse_iso(s):
    if s is None or not ISO.fullmatch(s):
        return None
    t = s.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    m = re.match(r"(.*T[0-9:]+)(\.[0-9]+)?(.*)", t)
    frac = (m.group(2) or "")[:7]
    try:
        d = datetime.fromisoformat(m.group(1) + frac + m.group(3))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def digits(s):
    return int(s) if s is not None and re.fullmatch(r"[0-9]+", s) else None


def half_up(s, places):
    q = Decimal(1).scaleb(-places)
    return Decimal(s).quantize(q, rounding=ROUND_HALF_UP)


def sha(*parts):
    if any(p is None for p in parts):
        return None
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def conform_row(table_id, r):
    """(key, fact dict) for a valid row, or None."""
    def number(x):
        return x is not None and NUM.fullmatch(x) is not None
    if r["c03"] is None or not r["c03"].startswith("2021S0503"):
        return None
    if table_id == POP:
        if r["c04"] != "Total - gender" or r["c05"] != "All ages" or not number(r["c01"]) or not number(r["c12"]):
            return None
        year = int(half_up(r["c01"], 0))
        value = int(half_up(r["c12"], 0))
        h = sha(r["c02"], r["c03"], r["c01"], r["c12"], r["c06"])
        key = (r["c03"], year)
        unit = r["c06"]
    elif table_id == LAB:
        if (r["c05"] != "Total - Gender" or r["c06"] != "15 years and over" or r["c04"] not in METRICS
                or not number(r["c01"]) or not number(r["c13"])):
            return None
        year = int(half_up(r["c01"], 0))
        value = half_up(r["c13"], 3)
        h = sha(r["c02"], r["c03"], r["c01"], r["c04"], r["c13"], r["c07"])
        key = (r["c03"], year, r["c04"])
        unit = r["c07"]
    else:
        return None
    name = r["c02"]
    province = None if name is None else name.rsplit(", ", 1)[-1]
    violations = []
    if name is None:
        violations.append("NULL_NAME")
    if unit is None:
        violations.append("NULL_UNIT")
    if not 0 <= year <= 9999:
        violations.append("YEAR_RANGE")
    if table_id == POP and abs(value) >= 10 ** 18:
        violations.append("POPULATION_RANGE")
    if table_id == LAB and abs(value) >= 10 ** 15:
        violations.append("VALUE_RANGE")
    return key, dict(name=name, province=province, value=value, unit=unit, hash=h, violations=violations)


def control_valid(row, known):
    expected = digits(row["source_record_count"])
    ingested = parse_iso(row["ingested_at_utc"])
    release = parse_iso(row["source_last_modified_utc"]) or ingested
    t, b = row["table_id"], row["batch_id"]
    ok = (expected is not None and expected > 0 and release is not None and ingested is not None and t in known
          and b is not None and re.fullmatch(r"[0-9]{8}-[0-9a-f]{16}", b) is not None
          and b.startswith(t.replace("-", "")[:8] + "-")
          and all(row[h] is not None and re.fullmatch(r"[0-9a-f]{64}", row[h]) for h in
                  ("source_archive_sha256", "data_csv_sha256"))
          and row["data_path"] == f"stats/{t}/batch_id={b}/data.csv"
          and row["manifest_path"] == f"stats/{t}/batch_id={b}/manifest.json")
    return ok, expected, release


@dataclass
class Model:
    known: set
    rows_by_file: dict
    ledger: dict = field(default_factory=dict)
    current: dict = field(default_factory=lambda: {POP: {}, LAB: {}})
    versions: dict = field(default_factory=lambda: {POP: [], LAB: []})
    quality: list = field(default_factory=list)
    quarantine: list = field(default_factory=list)
    outcomes: list = field(default_factory=list)
    runs: list = field(default_factory=list)
    loaded: dict = field(default_factory=dict)
    queues: list = field(default_factory=list)
    late: list = field(default_factory=list)

    def run(self, run_at, control_rows):
        latest = {}
        for r in control_rows:
            k = r["batch_id"]
            tup = tuple((r[c] is not None, r[c]) for c in ("source_loaded_at", *FIELDS, "source_file",
                                                          "source_row_number"))
            if k not in latest or tup > latest[k][0]:
                latest[k] = (tup, r)
        hw = {}
        for b, e in self.ledger.items():
            if e["status"] == "PUBLISHED":
                hw[e["table_id"]] = max(hw.get(e["table_id"], e["source_release_ts"]), e["source_release_ts"])
        queue = []
        for _, r in latest.values():
            ok, expected, release = control_valid(r, self.known)
            queue.append((release is None, release or datetime.min, r["batch_id"], r, ok, expected, release))
        queue.sort(key=lambda x: (x[0], x[1], x[2]))
        published = quarantined = 0
        for pos, (_, _, b, r, ok, expected, release) in enumerate(queue, start=1):
            skip = self.ledger.get(b, {}).get("status") == "PUBLISHED"
            self.queues.append((run_at, pos, b, release, "SKIP" if skip else "PROCESS"))
        for _, _, b, r, ok, expected, release in queue:
            if self.ledger.get(b, {}).get("status") == "PUBLISHED":
                continue
            if ok:
                mark = hw.get(r["table_id"])
                self.late.append((run_at, b, r["table_id"], release, mark, mark is not None and release < mark))
            e = dict(table_id=r["table_id"], source_release_ts=release, expected=expected, actual=None,
                     valid=None, run=run_at)
            reason = None
            if not ok:
                reason = "INVALID_CONTROL_METADATA"
            elif r["table_id"] in hw and release < hw[r["table_id"]]:
                reason = "OUT_OF_ORDER_SOURCE_RELEASE"
            else:
                rows = self.rows_by_file.get(r["data_path"], [])
                self.loaded.setdefault(b, len(rows))
                actual = len(rows)
                distinct = len({x["source_row_number"] for x in rows})
                e["actual"] = actual
                self.quality.append((run_at, b, "SOURCE_RECORD_COUNT", actual == expected, str(actual), str(expected)))
                self.quality.append((run_at, b, "SOURCE_FILE_UNIQUENESS", distinct == actual, str(distinct),
                                     str(actual)))
                if actual != expected:
                    reason = "SOURCE_RECORD_COUNT_MISMATCH"
                else:
                    facts = [f for f in (conform_row(r["table_id"], x) for x in rows) if f is not None]
                    keys = {k for k, _ in facts}
                    e["valid"] = len(facts)
                    check = "POPULATION_BUSINESS_KEY_UNIQUENESS" if r["table_id"] == POP else \
                        "LABOUR_BUSINESS_KEY_UNIQUENESS"
                    self.quality.append((run_at, b, check, len(facts) == len(keys), str(len(facts) - len(keys)), "0"))
                    if not facts or len(facts) != len(keys):
                        reason = "INVALID_POPULATION_GRAIN" if r["table_id"] == POP else "INVALID_LABOUR_GRAIN"
                    elif any(f["violations"] for _, f in facts):
                        reason = "CONTRACT_VIOLATION"
                    else:
                        cur = self.current[r["table_id"]]
                        created = 0
                        for k, f in facts:
                            old = cur.get(k)
                            if old is not None and old["hash"] == f["hash"]:
                                continue
                            v = dict(key=k, batch_id=b, release=release, **f)
                            self.versions[r["table_id"]].append(v)
                            cur[k] = v
                            created += 1
                        self.outcomes.append((b, run_at, actual, len(facts), created, actual - len(facts)))
            e["status"] = "QUARANTINED" if reason else "PUBLISHED"
            e["reason"] = reason
            self.ledger[b] = e
            if reason:
                quarantined += 1
                self.quarantine.append((run_at, b, reason))
            else:
                published += 1
        self.runs.append((run_at, "COMPLETED_WITH_QUARANTINE" if quarantined else "SUCCEEDED", published,
                          quarantined))


def run_model(control_rows, source_rows, known):
    by_file = {}
    for r in source_rows:
        by_file.setdefault(r["source_file"], []).append(r)
    m = Model(known=set(known), rows_by_file=by_file)
    runs = sorted({r["source_loaded_at"] for r in control_rows})
    for t in runs:
        m.run(t, [r for r in control_rows if r["source_loaded_at"] == t])
    return m


def history_rows(model, table_id):
    """Versions with validity: valid_to is the next version's valid_from of the key."""
    out = []
    by_key = {}
    for v in model.versions[table_id]:
        by_key.setdefault(v["key"], []).append(v)
    for k, vs in by_key.items():
        for i, v in enumerate(vs):
            nxt = vs[i + 1]["release"] if i + 1 < len(vs) else None
            out.append((*k, v["batch_id"], v["hash"], v["release"], nxt, nxt is None))
    return out
