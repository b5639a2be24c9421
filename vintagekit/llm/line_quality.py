"""Document quality from word and line repetition, within a document and across a host.

A line that many different documents of one host hold is boilerplate: it is removed, and a document
of which little remains is rejected. Copies of one document must not make its lines look like
boilerplate, so documents are told apart by the lines that few others hold: by the smallest hash of
their word triples, which copies and near copies share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized

SPACES = r"[\x20\x09-\x0D]+"
TRIM = " \t\n\x0b\f\r"
#: Up to so many different repeated triples are looked up one by one.
FEW = 32
#: Smallest triple hashes kept of a line. A changed word replaces three triples, so one of four stays.
SKETCH = 4
#: Orders of hashes in which the smallest common line of a document is taken.
ORDERS = 3


def _normal_lines(text: Column) -> Column:
    """The lines of a text in lower case and trimmed."""
    return F.transform(F.split(F.lower(text), "\n"), lambda l: F.btrim(l, F.lit(TRIM)))


def _triples(words: Column) -> Column:
    """A hash for each word and the two after it."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated_places() -> Column:
    """The places of the ``triples`` that occur twice, found by sorting them with their places."""
    order = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    # Equal triples are neighbours now: each element is compared with the one before it.
    steps = F.zip_with(order, F.slice(F.concat(F.slice(order, 1, 1), order), 1, F.size("triples")), lambda p, before: F.when(
        (p["hash"] == before["hash"]) & (p["place"] != before["place"]), F.array(before["place"], p["place"])))
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(steps))))


def measure_documents(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Counts of every row, with its ``lines`` (hash, length and sketch) and the hash ``copy``, which equal texts share."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"))
    # Split in a step of its own, so that it happens once a line and not once a word.
    split = F.transform(F.filter(_normal_lines(F.col("text")), lambda l: F.length(l) > 0), lambda l: F.struct(l.alias("line"), F.split(l, SPACES).alias("words")))
    hashed = F.transform(split, lambda l: F.struct(F.xxhash64(l["line"]).alias("hash"), F.length(l["line"]).alias("size"), _triples(l["words"]).alias("triples")))
    lines = F.transform(hashed, lambda l: F.struct(l["hash"].alias("hash"), l["size"].alias("size"), F.slice(F.sort_array(F.array_distinct(l["triples"])), 1, SKETCH).alias("sketch")))
    rows = rows.select("*", F.array_remove(F.split("text", SPACES), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda l: F.length(F.btrim(l, F.lit(TRIM))) > 0).alias("own_lines"),
                       lines.alias("lines"))
    rows = rows.select(
        "id", F.xxhash64("host").alias("host"), F.xxhash64("id", "host", "text").alias("key"), F.xxhash64("lines.hash").alias("copy"), "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("own_lines") - F.size(F.array_distinct("own_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(_triples(F.col("words")), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("triples"))
    ordered = F.when(F.size(F.array_distinct("triples")) < F.size("triples"), F.sort_array("triples")).otherwise(F.array().cast("array<long>"))
    rows = rows.select("*", ordered.alias("ordered"))
    rows = rows.select("*", F.array_distinct(F.filter("ordered", lambda h, i: (i > 0) & (F.get("ordered", F.greatest(i - 1, F.lit(0))) == h))).alias("twice")).drop("ordered")
    few = F.array_compact(F.transform("triples", lambda h, i: F.when(F.array_contains("twice", h), i)))
    repeated = F.when(F.size("twice") == 0, F.array().cast("array<int>")).when(F.size("twice") <= FEW, few).otherwise(_repeated_places())
    rows = rows.select("*", repeated.alias("repeated")).drop("triples", "twice")
    covered = F.aggregate(F.transform("repeated", lambda p, i: F.least(F.coalesce(F.get("repeated", i + 1) - p, F.lit(3)), F.lit(3)).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.select("*", covered.alias("n_repeat_words")).drop("repeated")


def common_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """``host`` and ``hash`` of the lines that more than ``max_documents`` different texts of a host hold."""
    lines = measured.select("host", "copy", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    frequent = lines.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "hash")
    return (lines.join(frequent, ["host", "hash"]).distinct().groupBy("host", "hash").agg(F.count("*").alias("n"))
            .where(F.col("n") > max_documents).select("host", "hash"))


def boilerplate_lines(holders: DataFrame, max_documents: int) -> DataFrame:
    """``host`` and ``hash`` of the ``common`` lines that more than ``max_documents`` different documents hold.

    ``holders`` are the measured rows with common lines. A document's origin is the smallest triple of
    its other lines. Those that share a triple with a common line are edited copies of it and don't
    count; documents without lines of their own are told apart by their set of common lines, through
    its smallest hashes in several orders, which edited copies of a document nearly always share.
    """
    is_common = lambda l: F.array_contains("common", l["hash"])
    triples = lambda kept, *columns: holders.select(*columns, F.explode(F.filter("lines", kept)).alias("l")).select(*columns, "l.hash", F.explode("l.sketch").alias("triple"))
    known = triples(is_common, "host").select("host", "triple", F.lit(True).alias("known")).distinct()
    own = triples(lambda l: ~is_common(l), "host", "copy").distinct().join(known, ["host", "triple"], "left")
    origins = (own.groupBy("host", "copy", "hash").agg(F.min("triple").alias("triple"), F.max("known").alias("known")).where(F.col("known").isNull())
               .groupBy("host", "copy").agg(F.min("triple").alias("origin")))
    held = holders.select("host", "copy", F.xxhash64(*[F.array_min(F.transform("common", lambda h, seed=seed: F.xxhash64(h, F.lit(seed)))) for seed in range(ORDERS)]).alias("least"), F.explode("common").alias("hash")).distinct()
    return (held.join(origins, ["host", "copy"], "left").select("host", "hash", F.coalesce("origin", "least").alias("origin")).distinct()
            .groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "hash"))


def _with_lines(measured: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """``measured`` with the array ``name``: the hashes of its lines that are ``known`` for its host."""
    lines = measured.select("id", "key", "host", F.explode("lines.hash").alias("hash"))
    held = lines.join(known, ["host", "hash"]).groupBy("id", "key").agg(F.collect_set("hash").alias(name))
    rows = measured.alias("m").join(held.alias("h"), F.col("m.id").eqNullSafe(F.col("h.id")) & (F.col("m.key") == F.col("h.key")), "left")
    return rows.select("m.*", F.coalesce(name, F.array().cast("array<long>")).alias(name))


def assess_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_documents: int = 20, min_left: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """One row for each row of ``docs`` with its counts and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than the share ``max_repeated`` of them in
    three-word windows that occur twice. ``boilerplate`` has the hashes of the lines to remove, and
    ``kept`` is false if the base failed or less than ``min_left`` of the characters would remain.
    Null texts count as empty, null hosts as one host; repeated rows get the same verdict. ``key``
    tells rows with the same id apart.
    """
    measured = materialized(measure_documents(docs, id_col, text_col, host_col))
    holders = materialized(_with_lines(measured, materialized(common_lines(measured, max_documents)), "common").where(F.size("common") > 0)
                           .select("id", "key", "host", "copy", "lines", "common"))
    rows = _with_lines(measured, materialized(boilerplate_lines(holders, max_documents)), "boilerplate")
    total = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, l: a + l["size"])
    removed = F.when(F.size("boilerplate") > 0, total(F.filter("lines", lambda l: F.array_contains("boilerplate", l["hash"])))).otherwise(0)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return rows.select(
        F.col("id").alias(id_col), "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (removed <= (1 - min_left) * total(F.col("lines")))).alias("kept"), "boilerplate")


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits) -> DataFrame:
    """``docs`` without rejected rows, and without boilerplate lines in those that stay; all columns as given."""
    verdicts = assess_documents(docs, id_col, text_col, host_col, **limits).where(~F.col("kept") | (F.size("boilerplate") > 0))
    changes = materialized(verdicts.select(F.col(id_col).alias("id"), "key", "kept", "boilerplate").dropDuplicates(["id", "key"]))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.xxhash64(f"row.{id_col}", f"row.{host_col}", F.coalesce(f"row.{text_col}", F.lit(""))).alias("row_key"))
    rows = rows.join(changes, F.col(f"row.{id_col}").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")), "left").where(F.coalesce("kept", F.lit(True)))
    text = F.col(f"row.{text_col}")
    lines = F.arrays_zip(F.split(text, "\n").alias("own"), _normal_lines(text).alias("normal"))
    cleaned = F.array_join(F.transform(F.filter(lines, lambda l: ~F.array_contains("boilerplate", F.xxhash64(l["normal"]))), lambda l: l["own"]), "\n")
    return rows.select(*[F.when(F.size("boilerplate") > 0, cleaned).otherwise(text).alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns])
