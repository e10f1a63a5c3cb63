"""Exact SentencePiece token ids of whole texts, and texts from ids, for byte-pair models.

A text's merges end in the only sequence of pieces that covers it and whose neighbours all stay
apart when merged anew by themselves. So the encoder takes the longest piece at each place,
checks it against the piece before it, and steps back where none fits. A place from which no
piece fits is marked, since every way to reach it ends in the same pieces."""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from caseflow.llm.columns import packed
from caseflow.llm.token_counts import model_bytes

SPACE = "▁"
#: Ways to cut a text where no piece goes on, the finest first: after a letter or digit before a sign,
#: or only before spaces. A line break always stands by itself. The raised 2 counts as a sign.
_SIGN, _LETTER = f"(?:[^\\w{SPACE}\n]|[_²])", "[^\\W_²]"
CHUNKS = [re.compile(f"\n|{SPACE}+{_SIGN}*{_LETTER}*|{_SIGN}+{_LETTER}*|{_LETTER}+"),
          re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+"), re.compile("(?s).+")]
#: Chunks that one worker remembers, and the longest worth remembering.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 40


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class Neighbours(dict):
    """Whether two pieces (the first may be empty) are still these two after merging their text anew."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self.scores = scores

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair of neighbours until none is left."""
        parts, none = list(text), float("-inf")
        scores = [self.scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            merged = parts[i] + parts.pop(i + 1)
            parts[i] = merged
            del scores[i]
            if i:
                scores[i - 1] = self.scores.get(parts[i - 1] + merged, none)
            if i < len(scores):
                scores[i] = self.scores.get(merged + parts[i + 1], none)
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        self[pair] = found = self.merge("".join(pair)) == [piece for piece in pair if piece]
        return found


class PieceCodec(dict):
    """Encodes and decodes texts with one model; as a dictionary it maps a chunk to its ids as 32-bit numbers."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        known = {1, 2, 3, 6}  # normal, unknown, control and byte pieces
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or trained.treat_whitespace_as_suffix
                or trained.model_type != trained.BPE or not trained.byte_fallback or {p.type for p in proto.pieces} - known):
            raise ValueError("only byte-pair models with byte fallback that leave the text as it is are supported")
        self.lead = SPACE if rules.add_dummy_prefix else ""
        self.ids, self.scores, self.bytes_from = {}, {}, [0] * 256
        self.output = []
        self.pieces = ahocorasick.Automaton()
        for i, piece in enumerate(proto.pieces):
            text = b""
            if piece.type == piece.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                self.pieces.add_word(piece.piece, piece.piece)
                text = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == piece.BYTE:
                self.bytes_from[int(piece.piece[3:5], 16)] = i
                text = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == piece.UNKNOWN:
                text = trained.unk_surface.encode()
            self.output.append(text)
        self.pieces.make_automaton()
        self.starts_with_space = {i for text, i in self.ids.items() if text.startswith(SPACE)}
        self.silent = {i for i, text in enumerate(self.output) if not text}
        self.chunks = next(chunks for chunks in CHUNKS if all(map(chunks.fullmatch, self.ids)))
        self.apart = Neighbours(self.scores)
        #: For each piece the next shorter one that it begins with, down to its first character.
        self.shorter = {}
        for text in self.ids:
            starts = (text[:size] for size in range(len(text) - 1, 0, -1))
            self.shorter[text] = next((start for start in starts if start in self.ids or len(start) == 1), None)

    def longest(self, chunk: str, at: int) -> str:
        """The longest piece that starts at a place of a chunk; a character without a piece stands by itself."""
        end, piece = next(self.pieces.iter_long(chunk, at), (at, chunk[at]))
        return piece if end + 1 - len(piece) == at else chunk[at]

    def split(self, chunk: str) -> list[str]:
        """The pieces of a chunk, in order."""
        size = len(chunk)
        failed = bytearray(size // 8 + 1)
        pieces: list[str] = []
        at, before, piece = 0, "", self.longest(chunk, 0)
        while True:
            while piece:
                end = at + len(piece)
                if self.apart[before, piece] and not failed[end >> 3] >> (end & 7) & 1:
                    break
                piece = self.shorter.get(piece)
            if piece:
                pieces.append(piece)
                if end == size:
                    return pieces
                at, before, piece = end, piece, self.longest(chunk, end)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = pieces.pop()
                at, before, piece = at - len(last), pieces[-1] if pieces else "", self.shorter.get(last)

    def __missing__(self, chunk: str) -> bytes:
        ids = array("i")
        for piece in self.split(chunk):
            own = self.ids.get(piece)
            ids.extend([self.bytes_from[b] for b in piece.encode()] if own is None else [own])
        found = ids.tobytes()
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers in one string of bytes."""
        if not text:
            return b""
        text = self.lead + text.replace(" ", SPACE)
        return b"".join(map(self.__getitem__, self.chunks.findall(text)))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that the model puts first."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "one-mark-per-byte")
        if self.lead:
            first = next((i for i in ids if i not in self.silent), None)
            return text[1:] if first in self.starts_with_space else text
        return text


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, token_ids): the ids of each whole text, without begin or end ids.

    NULL and empty texts have no ids. Repeated rows each get a row; an empty table gives an empty
    result; other columns are ignored. By default the 32k model in the folder TOKENIZER_DIR is used."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = piece_codec(model.value)
        found = [codec.encode(body.as_py() or "") for body in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    row = F.col("row")
    return packed(docs, key, text).select(row[key].alias("doc_id"), encode(row[text]).alias("token_ids"))


def decode_pieces(encoded: DataFrame, model_path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """`encoded` with a column decoded_text: the text of each row's ids; an empty one for no ids or NULL.

    Bytes that aren't valid UTF-8 become one replacement mark each."""
    model = encoded.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = piece_codec(model.value)
        return pa.array([codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.string())

    return encoded.withColumn("decoded_text", decode(F.col(ids)))
