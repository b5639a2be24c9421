"""Toxicity from a weighted finite-state grammar of clauses.

Words become classes (insult, threat, target, negation, report). Small automata, one for each way a
clause can be meant, read the classes side by side as one composed automaton, so an insult that is
negated or only reported differs from one aimed at somebody. Insulting words and stems are learned
from labelled rows, and each kind of clause weighs as much as its documents were labelled toxic.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from vintagekit.llm.storage import materialized
from vintagekit.session import ship_package

#: Labelled rows, at most, from which words and weights are learned.
SAMPLE_ROWS = 20_000
#: Learned words and stems, at most.
LEXICON_SIZE = 3_000

INSULTS = "idiot idiots moron morons stupid scum loser losers worthless pathetic disgusting imbecile dumbass asshole bastard"
THREATS = "kill murder strangle shoot stab hurt beat destroy"
TARGETS = "you your yours yourself u ya he she they them him her his their du ihr euch dich tu te vous toi usted ustedes vosotros ti"
NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says say wrote writes called calls claims claimed reported quoted sagte schrieb dit écrit dijo escribió"

#: Share of toxic documents among those with such a clause, before any were seen; 10 documents' worth.
PRIOR = {"insult": 0.7, "insult at": 0.9, "insult not": 0.2, "insult at not": 0.3, "insult told": 0.3, "insult at told": 0.4, "insult not told": 0.1, "insult at not told": 0.2,
         "threat": 0.2, "threat at": 0.6, "threat not": 0.1, "threat at not": 0.1, "threat told": 0.1, "threat at told": 0.2, "threat not told": 0.1, "threat at not told": 0.1}
PRIOR_DOCUMENTS = 10

# Each automaton: (state, word class) -> state; other classes lead back to its entry for "other".
_OFFENCE = {("", "insult"): "insult", ("", "threat"): "threat", ("threat", "insult"): "insult"}
_TARGET = {("", "target"): " at"}
_NEGATION = {("", "negation"): "1", ("1", "other"): "2", ("2", "other"): "3", ("3", "other"): "", **{(s, "target"): s for s in "123"},
             **{(s, "negation"): "1" for s in "23"}, **{(s, c): " not" for s in "123" for c in ("insult", "threat")}}
_REPORT = {("", "report"): "r", ("r", "insult"): " told", ("r", "threat"): " told"}
_CLASSES = ("insult", "threat", "target", "negation", "report", "other")


def compose(*machines: dict) -> dict:
    """One automaton that runs all ``machines`` side by side; its states are tuples of theirs."""
    table, todo = {}, [("",) * len(machines)]
    while todo:
        state = todo.pop()
        for c in _CLASSES:
            if (state, c) not in table:
                table[state, c] = tuple(m.get((s, c), s) for m, s in zip(machines, state))
                todo.append(table[state, c])
    return table


GRAMMAR = compose(_OFFENCE, _TARGET, _NEGATION, _REPORT)
CLAUSE_MARKS = ".!?;:\n"
_CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]")


class ClauseReader:
    """Finds the kinds of offensive clauses in a text, given insulting words and stems (ending in ``*``)."""

    def __init__(self, lexicon: list[str]):
        insult = [re.escape(w.rstrip("*")) + (r"\w*" if w.endswith("*") else r"\b") for w in [*INSULTS.split(), *lexicon]]
        self.insult = re.compile(rf"\b(?:{'|'.join(insult)})")
        self.offence = re.compile(rf"\b(?:{'|'.join([*insult, *(re.escape(w) + r'\b' for w in THREATS.split())])})")
        self.classes = {w: c for c, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in ws.split()}

    def kinds(self, text: str | None) -> set[str]:
        found, text, at = set(), (text or "").lower(), 0
        while hit := self.offence.search(text, at):
            start = max(at, 1 + max(text.rfind(mark, at, hit.start()) for mark in CLAUSE_MARKS))
            end = _CLAUSE_END.search(text, hit.end())
            at = end.end() if end else len(text)
            state = ("",) * 4
            for word in re.findall(r"[\w']+", text[start:at]):
                state = GRAMMAR[state, self.classes.get(word) or ("insult" if self.insult.match(word) else "other")]
            offence, target, negation, report = state
            if offence:
                found.add(offence + target + (negation if negation == " not" else "") + (report if report == " told" else ""))
        return found


def learn_lexicon(texts: DataFrame) -> list[str]:
    """Words and stems (with ``*``) that mark toxic texts; ``texts`` has ``text`` and ``toxic`` (0 or 1).

    A feature is kept if nine in ten of its documents are toxic and so many that chance can't
    explain it among all features tried.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w).between(3, 40)))
    stems = F.flatten(F.transform(F.col("w"), lambda w: F.transform(
        F.filter(F.array(*map(F.lit, (4, 5, 6))), lambda k: k < F.length(w)), lambda k: F.concat(F.substring(w, F.lit(1), k), F.lit("*")))))
    totals = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not totals[1] or totals[1] == totals[0]:
        return []
    base = totals[1] / totals[0]
    counts = (texts.select(words.alias("w"), "toxic").select(F.explode(F.array_distinct(F.concat("w", stems))).alias("feature"), "toxic")
              .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")))
    share = (F.col("toxic") / F.col("n")) * F.lit(0.999)
    evidence = F.col("n") * (share * F.log(share / base) + (1 - share) * F.log((1 - share) / (1 - base)))
    found = (counts.where((F.col("toxic") >= 3) & (F.col("toxic") >= 0.9 * F.col("n"))).withColumn("evidence", evidence)
             .where(F.col("evidence") >= 17).orderBy(F.desc("evidence"), F.desc(F.length("feature")), "feature").limit(LEXICON_SIZE).collect())
    kept: dict[str, int] = {}
    for row in found:
        stem = row.feature.rstrip("*")
        covered = any(k.endswith("*") and stem.startswith(k[:-1]) for k in kept)
        longer = sum(n for k, n in kept.items() if row.feature.endswith("*") and k.startswith(stem))
        if not covered and longer < 0.9 * row.n:
            kept[row.feature] = row.n
    return list(kept)


def _clause_kinds(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``docs`` (id and text first) with the text replaced by ``kinds``."""
    ship_package(docs.sparkSession)
    reader: list[ClauseReader] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader.append(ClauseReader(lexicon))
        for batch in batches:
            kinds = pa.array([sorted(reader[-1].kinds(t.as_py())) for t in batch.column(1)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), kinds, *batch.columns[2:]], names=["id", "kinds", *batch.schema.names[2:]])

    fields = docs.schema.fields
    return docs.mapInArrow(run, StructType([StructField("id", fields[0].dataType), StructField("kinds", ArrayType(StringType())), *fields[2:]]))


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and the ``clauses`` found, for every row.

    ``labelled`` has ``id_col`` and ``toxic``; at most ``SAMPLE_ROWS`` of its rows, taken by a hash of
    the id, are learned from. Rows with a null label or id teach nothing. Null and empty texts get
    the score of texts without offensive clauses. Without labels the prior weights hold.
    """
    sample = (labelled.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(SAMPLE_ROWS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    training = materialized(texts.join(F.broadcast(sample), "id"))
    lexicon = learn_lexicon(training)
    kinds = _clause_kinds(training, lexicon).select(F.explode(F.when(F.size("kinds") > 0, F.col("kinds")).otherwise(F.array(F.lit("")))).alias("kind"), "toxic")
    seen = {r.kind: r for r in kinds.groupBy("kind").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()}
    weights = {k: (PRIOR_DOCUMENTS * p + (seen[k].toxic if k in seen else 0)) / (PRIOR_DOCUMENTS + (seen[k].n if k in seen else 0)) for k, p in {"": 0.05, **PRIOR}.items()}
    table = F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(float(w))) for k, w in weights.items()))
    found = _clause_kinds(texts, lexicon)
    score = F.coalesce(F.array_max(F.transform("kinds", lambda k: F.element_at(table, k))), F.lit(float(weights[""])))
    return found.select(F.col("id").alias(id_col), score.cast(DoubleType()).alias("score"), F.col("kinds").alias("clauses")).select(
        id_col, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "clauses")
