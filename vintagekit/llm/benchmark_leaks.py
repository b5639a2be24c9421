"""Documents that contain benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers, names (capitalised words) and units become typed
placeholders. Five-word windows of the templates are joined by hash. The words behind the
placeholders must then map consistently: if "Tom" became "Ann" once, it did so everywhere in the passage.
Windows of the plain words in lower case are joined as well; they find copies in any case, and items
made mostly of names and numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized

WINDOW = 5
#: Units that count as such after a number.
UNITS = ("mm cm m km in ft miles mg g kg lb tons ml l s sec seconds min minutes h hours days weeks months years dollars euros cents percent degrees "
         "meters metres kilometers kilometres grams kilograms liters litres").split()
#: Long integers in the filter that lets only likely windows into the join.
FILTER_WORDS = 1 << 14


def _templates(texts: DataFrame) -> DataFrame:
    """``texts`` (with ``text``) with its ``words`` and, for each, its ``lowered`` form and its token in the template."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[^\p{L}\p{N}]+"), "")
    number = lambda w: (w >= "0") & (w < ":")

    def token(w: Column, i: Column) -> Column:
        return (F.when(number(w), "<number>").when(F.substring(F.lower(w), 1, 1) != F.substring(w, 1, 1), "<name>")
                .when(w.isin(UNITS) & (i > 0) & number(F.get("words", F.greatest(i - 1, F.lit(0)))), "<unit>").otherwise(w))

    return texts.withColumn("words", words).drop("text").withColumn("tokens", F.transform("words", token)).withColumn("lowered", F.transform("words", F.lower))


def _windows(i: Column, exact: bool) -> Column:
    """The hash of the window at ``i``: of its words if ``exact``, else of its template."""
    return F.xxhash64(F.lit(exact), *[F.get("lowered" if exact else "tokens", i + k) for k in range(WINDOW)])


def _item_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Each item's windows of words (``exact``), and of the template where most tokens are plain words.

    ``n_windows`` counts the first, ``n_plain`` the second, and ``plain`` tells whether a place has both.
    """
    items = _templates(benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).dropDuplicates())
    plain = lambda i: F.size(F.filter(F.slice("tokens", i + 1, WINDOW), lambda t: ~t.startswith("<"))) * 2 > WINDOW
    rows = items.where(F.size("words") >= WINDOW).withColumn("places", F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.struct(i.alias("j"), plain(i).alias("plain"))))
    rows = rows.select("*", F.size("places").alias("n_windows"), F.size(F.filter("places", lambda p: p["plain"])).alias("n_plain"), F.explode("places").alias("p"))
    rows = rows.select("*", "p.*", F.explode(F.when(F.col("p.plain"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("exact"))
    return rows.select("item", "n_windows", "n_plain", "j", "plain", "exact", F.when(F.col("exact"), _windows(F.col("j"), True)).otherwise(_windows(F.col("j"), False)).alias("hash"),
                       F.slice("words", F.col("j") + 1, WINDOW).alias("item_words"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", min_share: float = 0.8) -> DataFrame:
    """Pairs of ``id_col`` and ``item_col`` where the document holds at least ``min_share`` of the item.

    ``share`` is the part of the item's windows found word for word or with consistent slots: of all
    windows or of those with mostly plain words, whichever is larger. ``changed`` tells whether numbers,
    names or units differ; case doesn't count. Rows without an id, null texts and items of fewer than
    five words have no pairs. Rows that share an id count as one document.
    """
    items = materialized(_item_windows(benchmark, item_col, item_text_col))
    # A bitmap of fixed size keeps most windows out of the join; what it lets through is compared there.
    slot = lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    bits = {r[0]: r[1] for r in items.groupBy(slot(F.col("hash"))).agg(F.bit_or(bit(F.col("hash")))).collect()}
    if not bits:
        return docs.select(id_col).limit(0).crossJoin(benchmark.select(item_col).limit(0)).select("*", F.lit(0.0).alias("share"), F.lit(False).alias("changed"))
    bitmap = F.split(F.lit(",".join(str(bits.get(k, 0)) for k in range(FILTER_WORDS))), ",").cast("array<long>")
    rows = _templates(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    hashed = rows.select("*", *[F.transform("words", lambda w, i: _windows(i, exact)).alias(name) for name, exact in (("as_words", True), ("as_template", False))])
    likely = lambda hashes: F.array_compact(F.transform(hashes, lambda h, i: F.when(
        F.get(bitmap, slot(h)).bitwiseAND(bit(h)) != 0, F.struct(h.alias("hash"), i.alias("i"), F.slice("words", i + 1, WINDOW).alias("words")))))
    found = hashed.select("id", F.explode(F.concat(likely("as_words"), likely("as_template"))).alias("w"))
    pairs = found.select("id", "w.*").join(items, "hash")
    slots = F.filter(F.zip_with("item_words", "words", lambda a, b: F.struct(a.alias("a"), F.lower(b).alias("b"))),
                     lambda p: ~F.lower(p["a"]).eqNullSafe(p["b"]) | (F.lower(p["a"]) != p["a"]) | p["a"].rlike("^[0-9]"))
    # Each place where the item may stand is judged by itself.
    window = F.struct("j", "plain")
    placed = pairs.groupBy("id", "item", (F.col("i") - F.col("j")).alias("at")).agg(
        F.first("n_windows").alias("n_windows"), F.first("n_plain").alias("n_plain"), F.collect_set(window).alias("all"),
        F.collect_set(F.when(F.col("exact"), window)).alias("same"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda p: p["a"]))) == F.size("slots")
    changed = F.exists("slots", lambda p: ~F.lower(p["a"]).eqNullSafe(p["b"]))
    # Where slots contradict each other, only what stands there word for word counts.
    placed = placed.select("*", F.when(consistent, F.col("all")).otherwise(F.col("same")).alias("found"), changed.alias("changed")).where(F.size("found") > 0)
    found = placed.groupBy("id", "item").agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"), F.first("n_windows").alias("n_windows"),
                                             F.first("n_plain").alias("n_plain"), F.bool_and("changed").alias("changed"))
    of_plain = F.when(F.col("n_plain") > 0, F.size(F.filter("found", lambda w: w["plain"])) / F.col("n_plain"))
    return (found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.greatest(F.size("found") / F.col("n_windows"), of_plain).alias("share"), "changed")
            .where(F.col("share") >= min_share))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns as given, rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark, id_col, **options).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
