import hashlib
import random
import re
from collections import Counter

import pytest

from vintagekit.llm import benchmark_leaks, line_quality, private_data

PLAIN = [f"plain{i}" for i in range(60)]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(triples), set()
    for i, t in enumerate(triples):
        covered |= {i, i + 1, i + 2} if often[t] > 1 else set()
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_word_and_line_counts(spark):
    many = [f"w{i}" for i in range(120)]
    texts = [None, "", " ", "a b", "a b c a b c", "a b a b a b a", "x\n\n x \nx\n \t\nx", "é#b | ß\x0bc <d>\r\n a\xa0b", "no no no no", " ".join(many * 2), " ".join(many + ["z"] + many[3:])]
    docs = spark.createDataFrame([(i, t, "h", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    rows = {r.doc_id: r for r in line_quality.assess_documents(docs).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(t), repr(t)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_boilerplate_goes_and_copies_stay(spark):
    # Made-up hosts: 30 different texts share a footer, 40 copies of one text share all lines.
    own = lambda i: " ".join(f"d{i}w{k}" for k in range(60))
    rows = [(i, f"{own(i)}\nRead MORE on our site", "a") for i in range(30)]
    rows += [(100 + i, own(1000) + "\nanother line of the copied text", "a") for i in range(40)]
    footers = "\n".join(f"shared footer line {k} with quite a few words in it, repeated on all pages" for k in range(9))
    rows += [(200 + i, " ".join(f"e{i}w{k}" for k in range(3)) + "\n" + footers, "b") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    assert set(kept) == {*range(30), *range(100, 140)}
    assert kept[3] == own(3) and kept[100].endswith("\nanother line of the copied text")
    assert line_quality.keep_good_documents(docs.limit(0)).count() == 0
    nulls = spark.createDataFrame([(None, None, None), (None, " ".join(PLAIN), None), (None, " ".join(PLAIN), None)], docs.schema)
    assert line_quality.keep_good_documents(nulls).count() == 2


def test_boilerplate_is_counted_by_different_documents(spark):
    # Made-up hosts. On "a" 60 pages have 10 shared lines and a short one of their own; on "b" 300 copies
    # of one text, each with another word changed, share their footer with 30 other pages.
    words = lambda name, n: [f"{name}w{k}" for k in range(n)]
    shared = "\n".join(" ".join(words(f"s{k}", 10)) for k in range(10))
    rows = [(i, f"{shared}\n{' '.join(words(f'p{i}', 20))}", "a") for i in range(60)]
    footer = "read more on our site"
    for i in range(300):
        lines = [words(f"c{k}", 12) for k in range(8)]
        lines[i % 8][i // 8 % 12] = f"edit{i}"
        rows.append((100 + i, "\n".join([*map(" ".join, lines), footer]), "b"))
    rows += [(1000 + i, f"{' '.join(words(f'd{i}', 60))}\n{footer}", "b") for i in range(30)]
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert set(kept) == {*range(100, 400), *range(1000, 1030)}
    assert all(text == rows_text.removesuffix("\n" + footer) for doc_id, rows_text, _ in rows if (text := kept.get(doc_id)) is not None)


def test_repeats_in_long_texts_are_counted_exactly(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(n)) for n in (500, 3000, 9000)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert {r.doc_id: r.n_repeat_words for r in line_quality.assess_documents(docs).collect()} == {i: _counts(t)[-1] for i, t in enumerate(texts)}


def test_pages_of_common_lines_only_are_different_documents(spark):
    # Made-up pages: each takes 20 of 40 lines that the whole host shares.
    rng, lines = random.Random(5), [" ".join(f"l{k}w{j}" for j in range(10)) for k in range(40)]
    docs = spark.createDataFrame([(i, "\n".join(rng.sample(lines, 20)), "a") for i in range(200)], "doc_id long, text string, source string")
    assert line_quality.keep_good_documents(docs).count() == 0


def test_leaks_also_with_other_numbers_and_names(spark):
    item = "If Anna buys 12 apples for 3 dollars each and gives half of them to Tom how much did Anna pay for the apples she kept"
    changed = item.replace("Anna", "Maria").replace("12", "40").replace("dollars", "euros")
    mixed = changed.replace("Maria", "Jane", 1)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"before {item} after"), (2, f"before, {changed}!"), (3, f"x {mixed} y"), (4, " ".join(PLAIN)), (5, None), (6, item[: len(item) // 2]), (None, item), (1, "again")],
        "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): True}
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()} == {3, 4, 5, 6, None}
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_in_any_case_and_of_names_and_numbers(spark):
    item = "If Anna buys 12 apples for 3 dollars each and gives half of them to Tom how much did Anna pay for the apples she kept"
    names = "Anna Smith 12 Tom Brown 15 Maria Jones 17 Peter Black 19"
    benchmark = spark.createDataFrame([(1, item), (2, names)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {item.upper()} after"), (2, f"before {item.lower()} after"), (3, f"before {names} after"), (4, names.replace("Smith", "Miller").replace("Brown", "Green"))],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(1, 1, False), (2, 1, False), (3, 2, False)}


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _base_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_fixed_patterns_equal_plain_search(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "é a.b@c.example x@y.zz%q@r.st a@b", "1.2.3.4.5.6.7.8 300.1.1.1 0255.1.1.000001 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112 1 2  4111111111111111 12345678901234567890",
             "+1 (555) 010-9999 +49 30 1234567 ) +1 +2 3 + 4", "1" * 30_000 + "@" + "a" * 30_000, "a.b" * 9000, "𝔘 +12 345 678 90 me@home.example"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in private_data.find_private_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.base] == _base_spans(texts[r.doc_id]), repr(texts[r.doc_id])[:80]
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_masking_and_learned_spans(spark):
    # Made-up credentials and contacts.
    rows = [(i, f"login with password: x{i}Y9z8w7v6 or mail u{i}@mail.example now") for i in range(30)] + [(99, "order 555 123 4567 of version 2")]
    found = private_data.with_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = {r.doc_id: r.m for r in found.select("doc_id", private_data.mask_spans(found.text, found.spans).alias("m")).collect()}
    assert masked[3] == "login with [SECRET] or mail [EMAIL] now"
    assert masked[99] == "order 555 123 4567 of version 2"


def test_masking_leaves_nothing_of_a_secret(spark):
    # Made-up secrets: spaced and quoted, longer than usual, and with a valid card number or an address inside.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{key(i)}" here') for i in range(30)]
    rows += [(100, f"user api_key: {key(1) * 300} here"), (101, f"key 'secret' : '{key(2)},{key(3)};{key(4)}' here"),
             (102, f"login password={key(5)}x4111111111111111x{key(6)} here"), (103, f"login password={key(7)}!a@b.example!{key(8)} here")]
    found = private_data.with_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = {r.doc_id: r.m for r in found.select("doc_id", private_data.mask_spans(found.text, found.spans).alias("m")).collect()}
    assert {masked[i] for i in range(30)} == {"set [SECRET] here"}
    assert [masked[i] for i in range(100, 104)] == ["user [SECRET] here", "key '[SECRET] here", "login [SECRET] here", "login [SECRET] here"]


def test_masking_keeps_the_text_around_a_secret(spark):
    # Made-up secrets.
    key = "a1b2c3d4e5f6"
    texts = [f'{{"token":"{key}","text":"Everything else stays"}}', f"token={key}。这句话应该保留", f"<a token={key}>kept</a>", f"token='{key}', kept"]
    found = private_data.with_private_data(spark.createDataFrame([(i % 4, texts[i % 4]) for i in range(80)], "doc_id long, text string"))
    masked = {(r.doc_id, r.m) for r in found.select("doc_id", private_data.mask_spans(found.text, found.spans).alias("m")).collect()}
    assert masked == {(0, '{"[SECRET],"text":"Everything else stays"}'), (1, "[SECRET]。这句话应该保留"), (2, "<a [SECRET]>kept</a>"), (3, "[SECRET], kept")}


def test_reliable_labelers_are_recognised():
    votes = {(1, 1, 1): 40, (-1, -1, 1): 30, (-1, -1, -1): 30, (1, 1, -1): 20}
    chance = private_data.estimate_reliability(votes)
    assert chance[1, 1, -1] > 0.8 and chance[-1, -1, 1] < 0.2


@pytest.fixture(autouse=True)
def _utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
