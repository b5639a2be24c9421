import random

from vintagekit.llm import archive_fixity, chunks, licences, toxicity


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_shared_passages_are_found_and_clean_texts_are_not(spark):
    passages = [_prose(1000 + k, 70) for k in range(20)]
    rows = [(2 * k + j, f"{_prose(2 * k + j, 90 + j)} {p} {_prose(5000 + 2 * k + j, 40)}") for k, p in enumerate(passages) for j in (0, 1)]
    rows += [(100 + k, _prose(9000 + k, 200)) for k in range(20)] + [(200, None), (201, ""), (None, passages[0]), (202, "a" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = chunks.repeated_passages(docs).collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == set(range(40))
    for r in found:
        assert r.first == (r.doc_id % 2 == 0) and r.source_id == r.doc_id - r.doc_id % 2
        assert texts[r.doc_id].encode()[r.start:r.end].decode() in passages[r.doc_id // 2].join("  ")
    assert chunks.repeated_passages(docs.limit(0)).count() == 0


def test_chunks_cover_texts_and_don_t_depend_on_neighbours():
    texts = [_prose(k, 200).encode() for k in range(3)] + [b"", b"x"]
    together = chunks.chunk_ends(texts, 20)
    for text, ends in zip(texts, together):
        assert ends.tolist() == chunks.chunk_ends([text], 20)[0].tolist()
        assert (not text and not len(ends)) or ends[-1] == len(text)


def test_chunks_end_at_the_lowest_hash_nearby():
    text = _prose(5, 300).encode()
    hashes = [sum(int(chunks.GEAR[c]) << k for k, c in enumerate(reversed(text[max(0, end - 16):end]))) % 2**32 for end in range(1, len(text) + 1)]
    expected = [k + 1 for k in range(36, len(text) - 20) if hashes[k] < min(hashes[k - 20:k]) and hashes[k] <= min(hashes[k + 1:k + 21])]
    assert [e for e in chunks.chunk_ends([text], 20)[0].tolist() if 36 < e <= len(text) - 20] == expected


def test_passages_of_just_over_fifty_words_are_found(spark):
    passages = [_prose(20_000 + k, 51) for k in range(1000)]
    rows = [(2 * k + j, f"{_prose(30_000 + 2 * k + j, 30)} {p} {_prose(40_000 + 2 * k + j, 30)}") for k, p in enumerate(passages) for j in (0, 1)]
    found = chunks.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id").distinct().count()
    assert found >= 0.99 * len(rows)


def test_fixity_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{f}", 70_000 * k, f"record {f} {k}".encode()) for f in range(3) for k in range(80)]
    damaged = {("f1", 70_000 * 7): "DAMAGED", ("f1", 70_000 * 79): "LOST", ("f2", 5): "ADDED", ("f2", 0): "DAMAGED"}
    copy = [(f, o, None if (f, o) == ("f2", 0) else b"x" if damaged.get((f, o)) else r) for f, o, r in rows if damaged.get((f, o)) != "LOST"] + [("f2", 5, b"new"), (None, 1, b"y")]
    make = lambda data: spark.createDataFrame(data, "file string, offset long, record binary")
    got = {(r.file, r.offset): r.status for r in archive_fixity.audit_replicas(make(rows + rows[:3]), make(copy)).collect()}
    assert got == damaged
    assert archive_fixity.audit_replicas(make(rows), make(rows)).count() == 0
    small = [("a", 0, b"1")]
    assert [r.status for r in archive_fixity.audit_replicas(make(small), make([("a", 0, b"2")])).collect()] == ["DAMAGED"]
    assert [r.status for r in archive_fixity.audit_replicas(make(small), make([])).collect()] == ["LOST"]


def test_records_below_equal_nodes_are_not_compared(spark):
    make = lambda text: spark.createDataFrame([("f", 0, text), ("g", 0, text)], "file string, offset long, record string")
    levels = archive_fixity.build_trees(make("x"), make("y"))
    # Made-up roots: those of file "f" agree although its record differs.
    roots = [spark.createDataFrame([("f", 0, "same"), ("g", 0, digest)], "file string, node long, digest string") for digest in "ab"]
    assert [r.file for r in archive_fixity.differing_records([*levels[:-1], tuple(roots)]).collect()] == ["g"]


def test_licence_notices(spark):
    rows = [(i, _prose(i, 30)) for i in range(300)]
    rows += [(1000, "text\nReleased under the MIT License.\nmore"), (1001, "Licensed under the Apache License, Version 2.0."), (1002, "the driver lost his licence to fish here"), (1003, None), (1004, ""),
             (1005, _prose(7, 200) + " This work is licensed under the GNU General Public License, version 3. " + _prose(8, 100))]
    found = {r.doc_id: [(n.family, n.confirmed) for n in r.notices] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000] == [("MIT", True)] and found[1001] == [("Apache", True)] and ("GPL", True) in found[1005]
    assert not any(c for _, c in found[1002]) and not any(found[i] for i in (*range(300), 1003, 1004))


def test_licence_notices_in_other_words_and_side_by_side(spark):
    short = {2000: ("Available under CC BY-SA 4.0", "CC BY-SA"), 2001: ("Creative Commons Attribution 4.0 International", "CC BY"), 2002: ("GPLv3", "GPL"), 2003: ("Lizenziert unter CC BY 4.0", "CC BY")}
    rows = [(i, _prose(i, 30)) for i in range(300)] + [(i, text) for i, (text, _) in short.items()]
    rows += [(3000, f"{_prose(7, 100)} Released under the MIT License. Licensed under the Apache License, Version 2.0. {_prose(8, 100)}")]
    found = {r.doc_id: r.notices for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [n.family for n in found[i]] for i in short} == {i: [family] for i, (_, family) in short.items()}
    assert [(n.family, n.confirmed) for n in found[3000]] == [("MIT", True), ("Apache", True)]
    assert not any(found[i] for i in range(300))


def test_clauses_differ_by_aim_negation_and_report():
    reader = toxicity.ClauseReader(["grumph*"])
    kinds = {"you are an idiot": {"insult at"}, "he said the man is an idiot": {"insult at told"}, "this is not stupid": {"insult not"}, "I will kill you": {"threat at"},
             "Such grumphery! Fine day.": {"insult"}, "a fine day": set(), "": set()}
    assert {t: reader.kinds(t) for t in kinds} == kinds


def test_long_clauses_are_read_whole():
    reader = toxicity.ClauseReader([])
    texts = ["Fine. She said " + "and so on " * n + "that the man is an idiot. Fine." for n in (0, 100)]
    assert reader.kinds(texts[0]) == reader.kinds(texts[1]) and any("told" in kind for kind in reader.kinds(texts[1]))


def test_toxicity_on_held_out_rows(spark):
    # Made-up slurs: one stem with many endings.
    rng = random.Random(1)
    rows = [(i, _prose(i, 40) + (" zorgl" + "".join(rng.choice("aeiou") for _ in range(3)) if i % 4 == 0 else "") + " " + _prose(-i, 10), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 600] + [(None, 1), (601, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum(got[i].predicted == y for i, _, y in rows if i >= 600) >= 198
    assert got[9000].predicted == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0
