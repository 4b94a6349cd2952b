"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a byte-pair model file.  Its arcs read a piece's
text and write its id; a character outside the vocabulary is read by a fallback
arc that writes one id per UTF-8 byte.  Going from one piece to the next weighs
nothing, or infinitely much if the model's merges would join the two across
their common border.  Composed with an input, this leaves paths that spell it
out in pieces, and the path of least total weight (in the tropical semiring) is
the model's own encoding.

Where two neighbouring characters stand together in no piece (a word and the
full stop after it, say), every path has a border, so a text is composed stretch
by stretch.  Stretches repeat a lot, so their results are kept in a bounded
memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.columns import free_name

SPACE = "▁"
NEVER = 1 << 60
# Stretches and piece pairs remembered by one Python process.
MEMORY = 600_000


class _Memory(dict):
    """Results of a function by argument; emptied once it holds ``MEMORY`` of them."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(self) >= MEMORY:
            self.clear()
        self[key] = value = self.work(key)
        return value


def _stretches(pieces: Iterable[str]) -> re.Pattern:
    """A pattern that cuts a text only where no piece can span the cut.

    Characters that are neighbours in some piece get the same family; a stretch
    is a run of space marks and then characters of one family.
    """
    parent: dict[str, str] = {}

    def family(c: str) -> str:
        while parent.setdefault(c, c) != c:
            parent[c] = c = parent[parent[c]]
        return c

    for piece in pieces:
        body = piece.lstrip(SPACE)
        if SPACE in body:
            return re.compile("(?s).+")
        for a, b in zip(body, body[1:]):
            parent[family(a)] = family(b)
    families: dict[str, list[str]] = {}
    for c in parent:
        families.setdefault(family(c), []).append(c)
    runs = sorted((sorted(f) for f in families.values() if len(f) > 1), key=len, reverse=True)
    runs = ["[" + "".join(map(re.escape, f)) + "]+" for f in runs]
    return re.compile(f"(?s){SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+")


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        spec = schema.ModelProto()
        spec.ParseFromString(model)
        kinds = schema.ModelProto.SentencePiece
        if spec.trainer_spec.model_type != schema.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("the model must be of type BPE with byte fallback")
        normal = spec.normalizer_spec
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
            raise ValueError("the model must leave characters and white space as they are")
        if any(p.type == kinds.USER_DEFINED for p in spec.pieces):
            raise ValueError("user-defined pieces are not supported")
        self.prefix = SPACE if normal.add_dummy_prefix else ""
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        order = sorted(ids, key=lambda p: (-spec.pieces[ids[p]].score, ids[p]))
        self.rank = {p: r for r, p in enumerate(order)}
        self.longest = max(map(len, ids), default=1)
        self.stretches = _stretches(ids)
        # The two symbols a piece is merged from; pieces no merge ever forms are left out.
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in sorted(ids, key=len):
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if self._formed(left) and self._formed(right) and not self._merged_across(left, right, self.rank[piece]):
                    self.parts[piece] = left, right
                    break
        self.ids = {p: i for p, i in ids.items() if self._formed(p)}
        self.written = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for byte, i in self.byte_ids.items():
            self.written[i] = bytes([byte])
        self._start()

    def _start(self) -> None:
        self.follows = _Memory(lambda pair: not self._merged_across(*pair, NEVER))
        self.paths = _Memory(self._shortest_path)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("follows", "paths")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _formed(self, symbol: str) -> bool:
        return len(symbol) == 1 or symbol in self.parts

    def _edge(self, symbol: str, side: int, end: int) -> Iterator[tuple[str, int, int]]:
        """The symbols that in turn stand at one side of ``symbol``: text, when formed, when merged away."""
        while True:
            born = self.rank[symbol] if symbol in self.parts else -1
            yield symbol, born, end
            if symbol not in self.parts:
                return
            symbol, end = self.parts[symbol][side], born

    def _merged_across(self, left: str, right: str, end: int) -> bool:
        """Whether a merge before rank ``end`` joins symbols on both sides of the border.

        Equal merges happen from left to right, hence ``<`` for the left
        symbol and ``<=`` for the right one.
        """
        rights = list(self._edge(right, 0, end))
        for x, born_x, gone_x in self._edge(left, 1, end):
            for y, born_y, gone_y in rights:
                rank = self.rank.get(x + y)
                if rank is not None:
                    when = max(rank, born_x, born_y)
                    if when < gone_x and (when < gone_y or when == gone_y != end):
                        return True
        return False

    def _shortest_path(self, text: str) -> bytes:
        """Ids of the least-weight path that reads ``text``, as little-endian 32-bit integers.

        Only one path to each position has finite weight (the model encodes
        every prefix in one way), so arcs are tried longest first, and a
        position from which no arc leads on is never tried again.
        """
        ids, follows, longest, size = self.ids, self.follows, self.longest, len(text)
        path: list[str] = []
        dead: set[int] = set()
        at, length = 0, min(longest, size)
        while at < size:
            while length:
                piece = text[at : at + length]
                if (piece in ids or length == 1) and at + length not in dead and (not path or follows[path[-1], piece]):
                    break
                length -= 1
            if length:
                path.append(piece)
                at += length
                length = min(longest, size - at)
            else:
                dead.add(at)
                length = len(path.pop())
                at -= length
                length -= 1
        out: list[int] = []
        for piece in path:
            if piece in ids:
                out.append(ids[piece])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode())
        return np.array(out, dtype="<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text; none for a null or empty one."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        normal = self.prefix + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.paths.__getitem__, self.stretches.findall(normal))), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` write, without the space put before it."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def load_transducer(model_path: str) -> PieceTransducer:
    """Compile the model file at ``model_path``, a path the driver can open."""
    with open(model_path, "rb") as f:
        return PieceTransducer(f.read())


def encode_pieces(docs: DataFrame, transducer: PieceTransducer, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``pieces`` (``pieces_`` if that name is taken).

    Fields: ``ids``, the whole text's piece ids, and ``restored``, whether
    decoding them gives the text back.  Every row comes back once; a null or
    empty text has no ids and counts as restored.
    """

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.to_pylist()
            ids = [transducer.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, dtype=np.int32), *ids]))
            restored = pa.array([transducer.decode(i) == (t or "") for i, t in zip(ids, texts)], pa.bool_())
            yield pa.StructArray.from_arrays([lists, restored], names=["ids", "restored"])

    return docs.withColumn(free_name(docs, "pieces"), encode(F.col(text)))


def decode_pieces(docs: DataFrame, transducer: PieceTransducer, ids: str = "ids") -> DataFrame:
    """``docs`` with the text that column ``ids`` writes, as ``decoded`` (``decoded_`` if taken); null ids give null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else transducer.decode(np.asarray(r)) for r in rows], dtype=object)

    return docs.withColumn(free_name(docs, "decoded"), decode(F.col(ids)))
