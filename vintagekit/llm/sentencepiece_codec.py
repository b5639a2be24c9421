"""Exact SentencePiece BPE encoding and decoding with a merge-type prefix table.

For each prefix of a text, the encoding of that prefix ends in one certain piece. Storing that piece
for every prefix is enough: the encoding is read off backwards. A piece that the automaton finds at
the end of a prefix is the right one if it may follow the last piece of the shorter prefix, that
is, if the characters of the two pieces alone would merge into just these two.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from vintagekit.session import ship_package

SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Bytes of encoded words that a task remembers; beyond it the memory starts anew.
REMEMBERED_BYTES = 48 << 20
#: What an entry of a dictionary takes besides the word and its ids.
ENTRY_BYTES = 200
#: Pairs of pieces whose compatibility a Python worker remembers.
REMEMBERED_PAIRS = 400_000


class PieceModel:
    """The pieces of a BPE model file with byte fallback and without text normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        plain = not spec.normalizer_spec.precompiled_charsmap and not spec.normalizer_spec.remove_extra_whitespaces
        if spec.trainer_spec.model_type != 2 or not plain or not spec.normalizer_spec.add_dummy_prefix or any(p.type in (4, 5) for p in spec.pieces):
            raise ValueError("only BPE models with a leading space, no normalisation and no user-defined pieces are supported")
        self.names = [p.piece for p in spec.pieces]
        self.types = [p.type for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.rank = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL}
        self.byte_ids = [0] * 256
        for i, name in enumerate(self.names):
            if self.types[i] == BYTE:
                self.byte_ids[int(name[3:5], 16)] = i


class Encoder(dict):
    """Maps a word to the bytes of its ids (32 bits each), computing those not yet remembered."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        #: The automaton of all pieces: by character, the piece complete there (or -1) and what may follow.
        self.automaton: dict[str, tuple[int, dict]] = {}
        #: When a piece is complete, as a rank, and the pieces at its left and right edge with the time each is used up.
        self.done: dict[str, float] = {}
        self.left_edge: dict[str, list[tuple[str, float]]] = {}
        self.right_edge: dict[str, list[tuple[str, float]]] = {}
        for name in sorted(model.ids, key=len):
            merged, halves = self.merge(list(name))
            if len(merged) > 1:
                continue  # no text is ever encoded with it
            self.done[name] = max([model.rank[name] if halves else -math.inf, *(self.done.get(h, -math.inf) for h in halves)])
            self.left_edge[name], self.right_edge[name] = [(name, math.inf)], [(name, math.inf)]
            if halves:
                self.left_edge[name] += [(p, min(t, self.done[name])) for p, t in self.left_edge[halves[0]]]
                self.right_edge[name] += [(p, min(t, self.done[name])) for p, t in self.right_edge[halves[1]]]
            node = self.automaton
            for ch in name[:-1]:
                node = node.setdefault(ch, (-1, {}))[1]
            node[name[-1]] = (model.ids[name], node.get(name[-1], (-1, {}))[1])
        #: For each piece the pieces tried after it, and whether they may stand there; -1 is the start of a word.
        self.may_follow: dict[int, dict[int, bool]] = {}
        self.pairs = 0
        self.sizes = [len(n) for n in model.names]
        self.longest = max(map(len, self.done))
        self.held = 0
        # Words are encoded one by one where no piece reaches over their ends, also without the mark after them.
        inner = any(SPACE in n.lstrip(SPACE) or "\n" in n for n in model.ids)
        marks = "".join(m for m in ",.!?;:" if not any(re.search(rf"[^\W\d_][{m}]", n) for n in model.ids))
        word = (rf"{SPACE}?[^\W\d_]+(?=[{marks}])|" if marks else "") + f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+"
        self.words = re.compile("(?s).+" if inner else word).findall

    def merge(self, parts: list[str]) -> tuple[list[str], tuple]:
        """Merge neighbours, best rank first and leftmost first; also returns the halves merged last."""
        rank, halves = self.model.rank, ()
        while len(parts) > 1:
            best, at = min((rank.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == math.inf:
                break
            halves = (parts[at], parts[at + 1])
            parts[at:at + 2] = ["".join(halves)]
        return parts, halves

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay as they are when their characters are merged together."""
        if SPACE * 2 in left or SPACE * 2 in right:  # runs of spaces share one rank
            return self.merge(list(left + right))[0] == [left, right]
        rank, done = self.model.rank, self.done
        for a, a_used in self.right_edge[left]:
            for b, b_used in self.left_edge[right]:
                if (r := rank.get(a + b)) is not None:
                    when = max(r, done[a], done[b])
                    if when < a_used and when <= b_used:
                        return False
        return True

    def __missing__(self, word: str) -> bytes:
        last = [-1] * (len(word) + 1)  # stays -1 where a character is in no piece
        may_follow, names = self.may_follow, self.model.names
        for start in range(len(word)):  # all pieces that end here have been seen
            node, end = self.automaton, start
            before = last[start]
            followers = may_follow.get(before)
            if followers is None:
                followers = may_follow[before] = {}
            for ch in word[start:start + self.longest]:
                if (hit := node.get(ch)) is None:
                    break
                piece, node = hit
                end += 1
                if piece >= 0 and last[end] < 0:
                    if (fits := followers.get(piece)) is None:
                        fits = followers[piece] = before < 0 or self.compatible(names[before], names[piece])
                        self.pairs += 1
                    if fits:
                        last[end] = piece
        if self.pairs > REMEMBERED_PAIRS:
            may_follow.clear()
            self.pairs = 0
        ids, at = [], len(word)
        while at:
            if (piece := last[at]) >= 0:
                ids.append(piece)
                at -= self.sizes[piece]
            else:
                at -= 1
                ids += [self.model.byte_ids[b] for b in reversed(word[at].encode())]
        ids.reverse()
        out = array("i", ids).tobytes()
        if len(word) <= 64:
            if self.held > REMEMBERED_BYTES:
                self.forget()
            self.held += ENTRY_BYTES + 2 * len(word) + len(out)
            self[word] = out
        return out

    def forget(self) -> None:
        self.clear()
        self.held = 0

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers; none for a null or empty text."""
        return b"".join(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE)))) if text else b""


class Decoder:
    def __init__(self, model: PieceModel):
        self.types = model.types
        surface = {NORMAL: lambda n: n.replace(SPACE, " ").encode(), UNKNOWN: lambda n: UNKNOWN_SURFACE, CONTROL: lambda n: b"", BYTE: lambda n: bytes([int(n[3:5], 16)])}
        self.surface = [surface[t](n) for n, t in zip(model.names, model.types)]

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; bytes that are no UTF-8 become U+FFFD each, and the leading space goes."""
        parts = list(map(self.surface.__getitem__, ids))
        first = next((i for i, p in enumerate(parts) if p), None)
        if first is not None and self.types[ids[first]] == NORMAL:
            parts[first] = parts[first].removeprefix(b" ")
        runs, start = [], 0
        for end in [i for i, p in enumerate(parts) if not p and self.types[ids[i]] == CONTROL] + [len(parts)]:
            runs.append(_lenient(b"".join(parts[start:end])))
            start = end
        return "".join(runs)


def _lenient(raw: bytes) -> str:
    """UTF-8 text in which every byte that belongs to no character is U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(raw):
            for size in range(1, 5):
                try:
                    out.append(raw[at:at + size].decode())
                    break
                except UnicodeDecodeError:
                    continue
            else:
                out.append("\ufffd")
                size = 1
            at += size
        return "".join(out)


@lru_cache(2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(PieceModel(model))


@lru_cache(2)
def _decoder(model: bytes) -> Decoder:
    return Decoder(PieceModel(model))


def read_model(path: str) -> bytes:
    """The model file's bytes (about half a megabyte); tasks receive them, not the path."""
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(df: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``, the piece ids of the whole text, without begin or end ids.

    With ``decoded_col`` the text decoded from these ids is added, too. Null and empty texts have no
    ids and decode to an empty text. Repeated rows stay, and so do all other columns, except those
    named like the new ones, which are replaced.
    """
    def encoded(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        found = [encoder.encode(t.as_py()) for t in texts]
        offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
        return [ids, _decoded(ids, shared.value)] if decoded_col else [ids]

    shared = df.sparkSession.sparkContext.broadcast(model)
    added = [StructField(ids_col, ArrayType(IntegerType())), *([StructField(decoded_col, StringType())] if decoded_col else [])]
    return _with_columns(df, text_col, added, encoded, lambda: _encoder(shared.value).forget())


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text of the ids in ``ids_col``; empty for null or no ids. A column of that name is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return _with_columns(df, ids_col, [StructField(text_col, StringType())], lambda ids: [_decoded(ids, shared.value)])


def _decoded(ids: pa.Array, model: bytes) -> pa.Array:
    decode = _decoder(model).decode
    return pa.array([decode(i.values.to_pylist() if i.is_valid else []) for i in ids], pa.string())


def _with_columns(df: DataFrame, source: str, added: list[StructField], compute: Callable[[pa.Array], list[pa.Array]], finish: Callable[[], None] = lambda: None) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from the column ``source``; ``finish`` is called when a task ends."""
    ship_package(df.sparkSession)
    new = [f.name for f in added]
    kept = [(at, f) for at, f in enumerate(df.schema.fields) if f.name not in new]
    at, names = df.columns.index(source), [f.name for _, f in kept] + new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i, _ in kept], *compute(batch.column(at))], names=names)
        finally:
            finish()

    return df.mapInArrow(run, StructType([*[f for _, f in kept], *added]))
