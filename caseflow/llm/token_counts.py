"""Exact token counts at every prefix of a text, by dynamic programming.

A byte-pair encoding of a prefix ends in exactly one token whose neighbour, the last token
of the shorter prefix before it, stays its neighbour when both are encoded together. So the
count at each position follows from an earlier one, and one pass over a text answers how
many tokens any prefix has and how much of the text fits a budget."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from caseflow.llm.columns import packed, utf8_size

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

SPACE = "▁"
#: No token continues past a line break, or into a space from anything else.
CHUNK = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
#: Chunks that one worker remembers, and the longest worth remembering.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 40
#: Two token ids as one number: left * PAIR + right.
PAIR = 1 << 32


class PrefixCounter(dict):
    """Maps a chunk of text to the change in token count at each of its characters.

    The changes are signed bytes: a count can fall when characters merge into one token."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.lead = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        proto.normalizer_spec.add_dummy_prefix = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = ahocorasick.Automaton()
        self.text = {}
        for i, piece in enumerate(proto.pieces):
            if piece.type in (piece.NORMAL, piece.USER_DEFINED):
                self.pieces.add_word(piece.piece, (len(piece.piece), i))
                self.text[i] = piece.piece
        self.pieces.make_automaton()
        self.neighbours: dict[int, bool] = {}

    def stay(self, pair: int) -> bool:
        """Whether the texts of two tokens, encoded together, give these two tokens."""
        left, right = divmod(pair, PAIR)
        known = self.plain.encode(self.text[left] + self.text[right]) == [left, right]
        self.neighbours[pair] = known
        return known

    def __missing__(self, chunk: str) -> bytes:
        """Counts at each prefix of a chunk: one more than where its last token starts."""
        counts, last = [0] * (len(chunk) + 1), [-1] * (len(chunk) + 1)
        known, settled = self.neighbours.get, 0
        for end, (size, token) in self.pieces.iter(chunk):
            while settled < end:
                settled += 1
                if not counts[settled]:
                    counts[settled] = counts[settled - 1] + len(chunk[settled - 1].encode())
            if counts[end + 1]:
                continue
            start = end + 1 - size
            before = last[start]
            if before >= 0:
                pair = before * PAIR + token
                stays = known(pair)
                if not (self.stay(pair) if stays is None else stays):
                    continue
            counts[end + 1], last[end + 1] = counts[start] + 1, token
        # A character that ends no token is written as its UTF-8 bytes, each a token.
        for end in range(settled + 1, len(counts)):
            if not counts[end]:
                counts[end] = counts[end - 1] + len(chunk[end - 1].encode())
        changes = [b - a for a, b in zip(counts, counts[1:])]
        if len(chunk) > 31 and max(map(abs, changes)) > 127:
            raise OverflowError("a token count changed by over 127 at one character")
        found = bytes([change & 255 for change in changes])
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found

    def changes(self, text: str) -> np.ndarray:
        """The change in token count at each character; its running sum is the count at each prefix."""
        if not text:
            return np.zeros(0, np.int8)
        chunks = CHUNK.findall(self.lead + text.replace(" ", SPACE))
        found = np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int8)
        if not self.lead:
            return found
        # The space that the model puts first belongs to the first character.
        own = found[1:].copy()
        own[0] += found[0]
        return own


@lru_cache(maxsize=2)
def prefix_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content; by default the 32k model in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def prefix_token_counts(docs: DataFrame, model_path: str | None = None, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """(doc_id, prefix_changes): one signed byte per character, for storing beside the texts.

    Use `tokens_in_prefix` and `longest_prefix` on it. NULL and empty texts give no bytes."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    @F.pandas_udf("binary")
    def changes(texts: pd.Series) -> pd.Series:
        counter = prefix_counter(model.value)
        return texts.map(lambda t: counter.changes(t or "").tobytes())

    row = F.col("row")
    return packed(docs, key, text).select(row[key].alias("doc_id"), changes(row[text]).alias("prefix_changes"))


def tokens_in_prefix(changes: bytes, characters: int) -> int:
    """Tokens of a text's first `characters` characters."""
    return int(np.frombuffer(changes, np.int8)[:characters].sum(dtype=np.int64))


def longest_prefix(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most `budget` tokens."""
    fits = np.nonzero(np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64) <= budget)[0]
    return int(fits[-1]) + 1 if len(fits) else 0


def count_tokens(docs: DataFrame, limit: int = TOKEN_LIMIT, model_path: str | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and limit_chars, the longest prefix within the limit.

    The prefix counts are made and read in the same task, so they needn't be stored for this.
    NULL and empty texts have no tokens. Repeated rows each get a row; an empty table gives an
    empty result; other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    @F.pandas_udf("n_tokens long, limit_chars long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = prefix_counter(model.value)
        rows = []
        for body in texts:
            changes = counter.changes(body or "")
            total = int(changes.sum(dtype=np.int64))
            rows.append((total, len(changes) if total <= limit else longest_prefix(changes, limit)))
        return pd.DataFrame(rows, columns=["n_tokens", "limit_chars"], dtype="int64")

    row = F.col("row")
    counted = packed(docs, key, text).select(
        row[key].alias("doc_id"), utf8_size(row[text]).alias("n_bytes"), count(row[text]).alias("counted"))
    return counted.select("doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > limit).alias("over_limit"),
                          "counted.limit_chars")
