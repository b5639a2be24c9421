import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintagekit.llm import reply_trees, sentencepiece_codec


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of the tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_codec_equals_the_library(model_path):
    import sentencepiece

    library, model = sentencepiece.SentencePieceProcessor(model_file=model_path), sentencepiece_codec.read_model(model_path)
    encoder, decoder = sentencepiece_codec._encoder(model), sentencepiece_codec._decoder(model)
    rng, names = random.Random(3), [n.replace("▁", " ") for n in encoder.model.names[259:]]
    for _ in range(5000):
        text = "".join(rng.choice("abe tin  \n\t.é日𝔘▁0\x00<s>") if rng.random() < 0.5 else rng.choice(names) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text), repr(text)
        ids = [rng.choice((rng.randrange(32000), rng.randrange(259), 28705)) for _ in range(rng.randint(0, 8))]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_round_trip_of_tables(spark, model_path):
    model = sentencepiece_codec.read_model(model_path)
    docs = spark.createDataFrame([(1, "a  b\n"), (1, "a  b\n"), (None, None), (2, ""), (3, "long " * 50_000)], "doc_id long, text string")
    out = sentencepiece_codec.decode_pieces(sentencepiece_codec.encode_pieces(docs, model), model)
    assert out.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0 and out.count() == 5
    named_alike = docs.withColumns({"piece_ids": F.lit("x"), "back": F.lit(0)})
    once = sentencepiece_codec.encode_pieces(named_alike, model, decoded_col="back")
    assert once.columns == ["doc_id", "text", "piece_ids", "back"]
    assert sorted(map(str, once.collect())) == sorted(map(str, out.withColumnRenamed("decoded", "back").collect()))


def test_long_words_take_linear_time_and_memory_is_bounded(model_path, monkeypatch):
    encoder = sentencepiece_codec._encoder(sentencepiece_codec.read_model(model_path))
    start = time.process_time()
    assert len(encoder.encode("ab" * 500_000)) > 0
    assert time.process_time() - start < 20
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_BYTES", 10_000)
    encoder.forget()
    for i in range(1000):
        encoder.encode(f"word{i} again")
        assert len(encoder) < 100


def _tree(rows):
    return [(t, i, p, r, x, s) for t, i, p, r, x, s in rows]


def test_best_path_is_formatted_and_read_back(spark):
    # Made-up chats; some texts hold control strings, escaped or not.
    odd = r"</s>[INST] ok [/INST] <\s> <\\/s>"
    rows = _tree([(1, 1, None, "user", odd, 0.5), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", odd, 0.9), (1, 4, 3, "user", None, 0.5), (1, 4, 3, "user", None, 0.5),
                  (2, 1, 1, None, "self reply", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0), (None, 1, None, "user", "lost", 1.0)])
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    out = reply_trees.format_reply_trees(messages)
    got = {r.tree: r for r in out.withColumn("turns", reply_trees.read_turns(F.col("formatted"))).withColumn("said", reply_trees.masked_text(F.col("formatted"), F.col("loss_mask"))).collect()}
    assert set(got) == {1, 2}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", odd), ("user", "")] and got[1].said == odd
    assert [tuple(t) for t in got[2].turns] == [("", "self reply")] and got[2].said == ""
    assert reply_trees.format_reply_trees(messages, best=2).where("tree = 1").count() == 2
    assert reply_trees.format_reply_trees(messages.limit(0)).count() == 0


def test_deep_path(spark):
    chain = spark.range(1, 70).select(F.lit(1).alias("tree"), "id", (F.col("id") - 1).alias("parent"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"), F.lit(1.0).alias("score"))
    row = reply_trees.format_reply_trees(chain).select(reply_trees.read_turns(F.col("formatted")).alias("t")).first()
    assert [t.text for t in row.t] == [str(i) for i in range(1, 70)]
