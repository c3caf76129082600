"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads normalised text and writes piece ids.  It has an arc for
every piece, and arcs that spell characters without a piece as UTF-8 bytes.
A text is encoded by composing it with the transducer and taking the shortest
path in the tropical semiring (minimum over paths of the sum of weights).

* Unigram models weigh an arc with the negative log probability of its piece.
* BPE models weigh an arc with 0 if no merge would join the piece to the one
  before it, and with infinity otherwise.  Exactly one path stays finite: the
  result of carrying out the merges in order.
"""

from __future__ import annotations

import math
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

PIECE_FILE = "piece_bpe_32k.model"

_SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
#: Words, and pairs of neighbouring pieces, remembered by each Python worker.
_MEMO_WORDS = 900_000


def _word_pattern(pieces) -> re.Pattern:
    """Words that can be encoded alone, as no piece reaches from one into the next.

    A word ends before a space, and before a mark that no piece has right after
    anything but a space or another such mark.
    """
    if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
        return re.compile(r".+", re.S)
    marks = {c for piece in pieces for c in piece if not c.isalpha() and not c.isdecimal()} - {_SPACE}
    joined = True
    while joined:
        joined = {c for piece in pieces for before, c in zip(piece, piece[1:])
                  if c in marks and before not in marks and before != _SPACE}
        marks -= joined
    some = "".join(re.escape(c) for c in sorted(marks))
    before = f"{_SPACE}+[{some}]*|[{some}]+" if marks else f"{_SPACE}+"
    return re.compile(f"(?:{before})[^{_SPACE}{some}]*|[^{_SPACE}{some}]+")


def _arcs_of(pieces) -> dict:
    """A trie of pieces. Each node lists under "" the arcs that end at it or before it, longest first.

    A character that is no piece has an arc of its own.
    """
    root = {"": ()}
    for piece in sorted(pieces):  # the beginnings of a piece come before it
        node = root
        for c in piece:
            node = node.setdefault(c, {"": node[""] or (c,)})
        if piece not in node[""]:
            node[""] = (piece, *node[""])
    return root


class _Memo(dict):
    """Results of a function of strings. Those of long strings are not kept, and a full memory is emptied."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: str):
        result = self.function(key)
        if len(key) < 100:
            if len(self) >= _MEMO_WORDS:
                self.clear()
            self[key] = result
        return result


class PieceTransducer:
    """A SentencePiece model compiled for encoding and decoding."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.merges = proto.trainer_spec.model_type == _BPE
        rules = proto.normalizer_spec
        self.prefix = _SPACE if rules.add_dummy_prefix else ""
        # A character map, and the removal of extra white space, are the model's own normaliser.
        own_rules = rules.precompiled_charsmap or rules.remove_extra_whitespaces
        self.normaliser = sentencepiece.SentencePieceProcessor(model_proto=model) if own_rules else None
        pieces = proto.pieces
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type in (_NORMAL, _USER_DEFINED)}
        self.costs = [max(-p.score, 0.0) for p in pieces]
        self.unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(pieces) if p.type == _BYTE}
        self.unknown_cost = max((self.costs[i] for i in self.ids.values()), default=0.0) + _UNKNOWN_PENALTY
        self.arcs = _arcs_of(self.ids)
        self.words = _word_pattern(self.ids)
        # Splitting at spaces first is much faster than matching words.
        spaced = self.words.pattern != ".+"
        self.chunks = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+") if spaced else self.words
        texts = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL else
                 b" \xe2\x81\x87 " if p.type == _UNKNOWN else p.piece.replace(_SPACE, " ").encode() for p in pieces]
        self.texts = pa.array(texts, pa.binary())
        self._edges: dict[str, tuple[list, list] | None] = {}
        self._joins: dict[str, dict[str, bool]] = {}
        self._n_joins = 0
        self._written = _Memo(self._write)
        self._encoded = _Memo(self._encode_chunk)

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as 32-bit integers."""
        if not text:
            return b""
        text = self.normaliser.normalize(text) if self.normaliser else self.prefix + text.replace(" ", _SPACE)
        return b"".join(map(self._encoded.__getitem__, self.chunks.findall(text)))

    def _encode_chunk(self, chunk: str) -> bytes:
        words = self.words.findall(chunk)
        if len(words) > 1:
            return b"".join(map(self._encoded.__getitem__, words))
        return b"".join(map(self._written.__getitem__, self.shortest_path(chunk)))

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """The texts of lists of piece ids; nulls and ids outside the model are left out."""
        ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(lists), 0)))
        known = (ids >= 0) & (ids < len(self.texts))
        ends = np.append(0, np.cumsum(known))[ends].astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.texts.take(pa.array(ids[known]))), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # some bytes make no characters
            texts = pa.array([text.as_py().decode("utf-8", "replace") for text in joined], pa.string())
        return pc.replace_substring_regex(texts, "^ ", "", max_replacements=1) if self.prefix else texts

    def shortest_path(self, text: str) -> list[str]:
        """Pieces along the path of the lowest weight through text composed with the transducer."""
        return self._finite_path(text) if self.merges else self._lightest_path(text)

    def _arcs(self, text: str, start: int) -> tuple[str, ...]:
        """Pieces that begin at a place, longest first; a character without a piece stands for itself."""
        node = self.arcs
        for end in range(start, len(text)):
            following = node.get(text[end])
            if following is None:
                break
            node = following
        return node[""] or (text[start],)

    def _lightest_path(self, text: str) -> list[str]:
        """Relax arcs from left to right, as no weight is negative."""
        best = [(0.0, "")] + [(math.inf, "")] * len(text)  # weight and last piece of the best path to each place
        for start in range(len(text)):
            for piece in self._arcs(text, start):
                weight = best[start][0] + (self.costs[self.ids[piece]] if piece in self.ids else self.unknown_cost)
                if weight < best[start + len(piece)][0]:
                    best[start + len(piece)] = (weight, piece)
        path, end = [], len(text)
        while end:
            path.append(best[end][1])
            end -= len(path[-1])
        return path[::-1]

    def _finite_path(self, text: str) -> list[str]:
        """Search depth-first, longest pieces first, for the one path without an infinite weight.

        To each place leads one such path at most, so none is left twice.
        """
        path, ends, waiting = [""], [0], [iter(self._arcs(text, 0))]
        while True:
            before = path[-1]
            joins = self._joins.get(before)
            if joins is None:
                joins = self._joins[before] = {}
            for piece in waiting[-1]:
                apart = joins.get(piece)
                if apart is None:
                    if self._n_joins >= _MEMO_WORDS:
                        self._joins.clear()
                        self._n_joins = 0
                    self._n_joins += 1
                    apart = joins[piece] = self._stay_apart(before, piece)
                if apart:
                    break
            else:  # back from a dead end
                path.pop()
                ends.pop()
                waiting.pop()
                continue
            path.append(piece)
            ends.append(ends[-1] + len(piece))
            if ends[-1] == len(text):
                return path[1:]
            waiting.append(iter(self._arcs(text, ends[-1])))

    def _write(self, piece: str) -> bytes:
        """The ids that an arc writes, as 32-bit integers."""
        if piece in self.ids:
            ids = [self.ids[piece]]
        else:
            ids = [self.bytes.get(b, self.unknown) for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart while merges are carried out."""
        ours, theirs = self._stages(left), self._stages(right)
        if theirs is None:
            return False
        if not left:
            return True
        # Of merges of the same cost the leftmost comes first.
        for end, end_until in ours[1]:
            for start, start_until in theirs[0]:
                joined = self.ids.get(end + start)
                if joined is not None and self.costs[joined] < end_until and self.costs[joined] <= start_until:
                    return False
        return True

    def _stages(self, piece: str) -> tuple[list, list] | None:
        """First and last parts of a piece while it is merged, each with the cost of the merge that ends it.

        None if merging the characters of the piece does not give the piece.
        """
        if piece not in self._edges:
            parts, firsts, lasts = list(piece), [], []
            while len(parts) > 1:
                pairs = [(self.costs[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
                if not pairs:
                    break
                cost, i = min(pairs)
                if i == 0:
                    firsts.append((parts[0], cost))
                if i == len(parts) - 2:
                    lasts.append((parts[-1], cost))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            whole = [(piece, math.inf)]
            self._edges[piece] = (firsts + whole, lasts + whole) if len(parts) == 1 else None
        return self._edges[piece]


@cache
def transducer(path: str) -> PieceTransducer:
    """One compiled model for each Python worker."""
    with open(path, "rb") as model:
        return PieceTransducer(model.read())


def model_path(folder: str | None = None, name: str = PIECE_FILE) -> str:
    """Path of a model file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_pieces(docs: DataFrame, text: str = "text", into: str = "ids", model: str | None = None) -> DataFrame:
    """Add the piece ids of each whole text; null and empty texts have none.

    Rows, repeated ones too, and other columns stay; a column named like ``into`` is replaced.
    """
    model = model or model_path()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [transducer(model).encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))

    return docs.withColumn(into, encode(F.col(text).cast("string")))


def decode_pieces(docs: DataFrame, ids: str = "ids", into: str = "text", model: str | None = None) -> DataFrame:
    """Add the text of each list of piece ids; a null list gives an empty text.

    Rows, repeated ones too, and other columns stay; a column named like ``into`` is replaced.
    """
    model = model or model_path()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return transducer(model).decode(lists)

    return docs.withColumn(into, decode(F.col(ids).cast("array<int>")))
