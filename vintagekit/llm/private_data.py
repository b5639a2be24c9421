"""Personal data found by fixed patterns and by a classifier trained without labels.

The fixed patterns (addresses, card and phone numbers) always count. Looser candidates are judged by
several labelers: patterns, gazetteers and the words before them, each voting yes, no or nothing.
Expectation-maximisation estimates how reliable each labeler is from how they agree, and a logistic
span classifier learns from the resulting probabilities. Votes are counted by Spark; what reaches
the driver are counts for each combination of votes and features, whose number doesn't grow.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "national_id", "secret")
# Possessive quantifiers keep the search linear in long runs; where a run can't match from its start, it can't from later on.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?=(?:[ -]?[0-9]){12})(?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Cheap tests that any text with a match passes.
HINTS = {"email": lambda t: t.contains("@"), "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"), "card": lambda t: t.rlike(r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), "phone": lambda t: t.rlike(r"\+[0-9]")}
LOOSE = (r"""AKIA[0-9A-Z]{16}|(?i:password|passwd|secret|api[_-]?key|token)["']? *+[=:] *+(?:"[^"\s]{6,}+"?+|'[^'\s]{6,}+'?+|[!-~&&[^"'<>{},;]]{6,}+)|(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"""
         r"|(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])|[A-Za-z0-9._]{2,40} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,40} ?[\[(]dot[\])] ?[a-z]{2,10}")
CONTEXT = {"email": "mail|contact|write|kontakt|correo|courriel", "phone": "phone|call|tel|mobile|fax|telefon|llame|appel", "national_id": "ssn|social security|tax",
           "secret": "login|key|credential|access|aws|user", "card": "card|visa|payment|karte|tarjeta|carte", "ip": "host|server|address|client| ip"}
AGAINST = "order|isbn|version|invoice|ticket|example|part no|article"
GAZETTEER = r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk)$|dot[\])] ?(com|org|net|edu|de|fr|es)$|^\+(1|7|20|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]) ?|^\(?(2|3|4|5|6|7|8|9)[0-9]{2}\)?.(?!555)|^AKIA|^(password|passwd|api)"
LABELERS = ("pattern", "gazetteer", "context", "against")
FEATURES = ("long", "mixed", "separated")


def _matches(text: Column, pattern: str) -> Column:
    """All matches with ``start`` and ``end`` (characters) and the ``before`` text of at most 40 characters."""
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    spans = F.aggregate(
        F.arrays_zip(between.alias("gap"), values.alias("value")), F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("found")),
        lambda s, m: F.when(m["value"].isNull(), s).otherwise(F.struct(
            (s["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("at"),
            F.concat(s["found"], F.array(F.struct((s["at"] + F.length(m["gap"])).alias("start"), (s["at"] + F.length(m["gap"]) + F.length(m["value"])).alias("end"),
                                                  m["value"].alias("value"), F.lower(F.right(m["gap"], F.lit(40))).alias("before")))).alias("found"))))
    return spans["found"]


def _luhn(digits: Column) -> Column:
    odd = F.length(digits) % 2
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.struct(F.substr(digits, i, F.lit(1)).cast("int").alias("d"), (i % 2 != odd).alias("plain")))
    return F.aggregate(values, F.lit(0), lambda s, v: s + F.when(v["plain"], double(v["d"])).otherwise(v["d"])) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) < 4) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(F.right(F.concat(F.lit("0"), p), F.lit(4)).cast("int"), F.lit(0)) <= 255)
    return F.lit(True)


def _candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """Every ``row`` with its ``base`` spans and the ``loose`` ones that overlap none of them, or are secrets that reach beyond them."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    found = [F.when(HINTS[k](F.col("text")), _matches(F.col("text"), PATTERNS[k])).otherwise(none).alias(k) for k in BASE]
    hint = F.col("text").rlike(r"[0-9]{3}.{1,2}[0-9]{2}|(?i)password|passwd|secret|api.?key|token|.at[\])]")
    rows = rows.select("row", *found, F.when(hint, _matches(F.col("text"), LOOSE)).otherwise(none).alias("loose"))
    base = [F.transform(_kept(k), _as_kind(k)) for k in BASE]
    value = lambda m: m["value"]
    kind = lambda m: (F.when(value(m).rlike("^(AKIA|(?i:password|passwd|secret|api|token))"), "secret").when(value(m).rlike("^[0-9]{3}-[0-9]{2}-"), "national_id")
                      .when(value(m).rlike("[a-z]"), "email").otherwise("phone"))
    rows = rows.select("row", F.concat(*base).alias("base"), F.transform("loose", lambda m: F.struct(kind(m).alias("kind"), *[m[c].alias(c) for c in ("start", "end", "value", "before")])).alias("loose"))
    beyond = lambda m, b: (m["kind"] == "secret") & ((m["start"] < b["start"]) | (b["end"] < m["end"]))
    return rows.withColumn("loose", F.filter("loose", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]) & ~beyond(m, b))))


def _kept(kind: str) -> Column:
    return F.filter(kind, lambda m: _valid(kind, m["value"]))


def _as_kind(kind: str):
    return lambda m: F.struct(F.lit(kind).alias("kind"), *[m[c].alias(c) for c in ("start", "end", "value", "before")])


def _judged(m: Column) -> dict[str, Column]:
    """The labelers' votes (1, 0 or -1) and the features (0 or 1) of a candidate."""
    near = F.lit(False)
    for kind, words in CONTEXT.items():
        near = near | ((m["kind"] == kind) & m["before"].rlike(words))
    value, vote = m["value"], lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
    return {
        "pattern": vote(value.rlike(r"""^(AKIA[0-9A-Z]{16}|\+.*|.*@.*|[A-Za-z_-]++["']? *+[=:] *+["']?(?=\S*[0-9])(?=\S*[A-Za-z])\S{8,})$"""), value.rlike(r"""^([A-Za-z_-]++["']? *+[=:] *+["']?[a-z]+[^\sA-Za-z0-9]*|(000|666|9[0-9]{2})-.*|[^0-9]*[0-9][^0-9]*)$""")),
        "gazetteer": vote(value.rlike(GAZETTEER)), "context": vote(near), "against": vote(F.lit(False), m["before"].rlike(AGAINST)),
        "long": (F.length(value) > 14).cast("int"), "mixed": value.rlike("[0-9]").cast("int") * value.rlike("[A-Za-z]").cast("int"), "separated": value.rlike("[ =:@-]").cast("int")}


def estimate_reliability(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """By expectation-maximisation, the probability of being personal data for each combination of votes.

    ``counts`` has how often each tuple of votes occurs. Labelers are taken as independent given the
    truth; each starts as right in four of five votes.
    """
    labelers = range(len(next(iter(counts), ())))
    rate, right = 0.5, {(j, v, y): {1: 0.4, 0: 0.5, -1: 0.1}[v * (1 if y else -1)] for j in labelers for v in (1, 0, -1) for y in (True, False)}
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = (p * math.prod(right[j, v, y] for j, v in enumerate(votes)) for y, p in ((True, rate), (False, 1 - rate)))
            chance[votes] = yes / (yes + no)
        total = sum(counts.values())
        mass = {True: sum(n * chance[v] for v, n in counts.items())}
        mass[False] = total - mass[True]
        rate = min(0.95, max(0.05, mass[True] / total))
        seen: dict[tuple, float] = defaultdict(float)
        for votes, n in counts.items():
            for j, v in enumerate(votes):
                seen[j, v, True] += n * chance[votes]
                seen[j, v, False] += n * (1 - chance[votes])
        # Ten imagined votes keep the start's meaning of yes and no.
        right = {(j, v, y): (seen[j, v, y] + 10 * {1: 0.4, 0: 0.5, -1: 0.1}[v * (1 if y else -1)]) / (mass[y] + 10) for j, v, y in right}
    return chance


def train_classifier(rows: list[tuple[list[float], float, int]], steps: int = 300, rate: float = 0.5) -> list[float]:
    """Weights of a logistic regression on (features, probability, count) rows; the last is the bias."""
    weights, total = [0.0] * (len(rows[0][0]) + 1), sum(n for *_, n in rows)
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for x, wanted, n in rows:
            off = (1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, [*x, 1.0])))) - wanted) * n / total
            slope = [s + off * v for s, v in zip(slope, [*x, 1.0])]
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return weights


def _inputs(judged: dict) -> list:
    return [judged[c] for c in (*LABELERS, *FEATURES)]


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_probability: float = 0.6) -> DataFrame:
    """``id_col`` and ``spans`` of every row, as ``with_private_data`` finds them; other columns are not read."""
    return with_private_data(docs.select(id_col, text_col), text_col, "spans", min_probability).select(id_col, "spans")


def with_private_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans", min_probability: float = 0.6) -> DataFrame:
    """Add ``spans_col``: kind, start and end (characters, end exclusive), and whether a fixed pattern (``base``) found it.

    Spans are ordered by kind (as in ``KINDS``), then start. Null and empty texts have none. All other
    columns and repeated rows stay as given.
    """
    found = _candidates(docs, text_col)
    both = F.concat(F.transform("base", lambda m: F.struct(F.lit(1).alias("base"), m.alias("m"))), F.transform("loose", lambda m: F.struct(F.lit(0).alias("base"), m.alias("m"))))
    judged = _judged(F.col("c.m"))
    counts = found.select(F.explode(both).alias("c")).select(*[v.alias(k) for k, v in judged.items()]).groupBy(*judged).count().collect()
    keep = F.array().cast(found.schema["loose"].dataType)
    if counts:
        votes: dict[tuple, int] = defaultdict(int)
        for r in counts:
            votes[tuple(r[c] for c in LABELERS)] += r["count"]
        chance = estimate_reliability(votes)
        weights = train_classifier([([float(x) for x in _inputs(r.asDict())], chance[tuple(r[c] for c in LABELERS)], r["count"]) for r in counts])

        def likely(m: Column) -> Column:
            total = F.lit(weights[-1])
            for w, x in zip(weights, _inputs(_judged(m))):
                total = total + w * x
            return total >= math.log(min_probability / (1 - min_probability))

        keep = F.filter("loose", likely)
    span = lambda base: lambda m: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).alias("order"), m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"), F.lit(base).alias("base"))
    spans = F.array_sort(F.concat(F.transform("base", span(True)), F.transform(keep, span(False))))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns], F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "base")])).alias(spans_col))


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one, named after the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.when(s["start"] < a["at"], a.withField("at", F.greatest(a["at"], s["end"]))).otherwise(F.struct(s["end"].alias("at"), F.concat(a["parts"], F.array(
            F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("parts"))))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text)))).otherwise(text)
