"""Sentence encoding of documents and requests into unit vectors.

Any encoder `f(list[str]) -> array (n, dim)` can be plugged in; it runs inside
the executors on Arrow batches through an iterator UDF, so a model is
loaded once per Python worker rather than once per row. The default is an
offline lexical encoder (signed feature hashing of word tokens), which keeps
the data flow runnable without a neural model; its neighbours are lexical, not
semantic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w\w+", re.UNICODE)
VECTOR = pa.list_(pa.float32())
#: Texts that the encoder gets at once.
TEXTS_AT_ONCE = 1_024


def hashing_encoder(dim: int = 384) -> Callable[[list], np.ndarray]:
    """Signed feature hashing of lower-cased word tokens, or of characters in a text
    without a word of two letters. Every vector has unit length; where nothing is
    left to normalise, as in an empty text, it is the first axis."""
    def encode(texts: list) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for i, t in enumerate(texts):
            if not t:
                out[i, 0] = 1.0
                continue
            for tok in TOKEN.findall(t.lower()) or t.lower():
                h = xxhash.xxh64_intdigest(tok)
                out[i, h % dim] += 1.0 if (h >> 63) & 1 else -1.0
            n = np.linalg.norm(out[i])
            if n > 0:
                out[i] /= n
            else:
                out[i, 0] = 1.0
        return out
    return encode


def encoded(encoder: Callable[[list], np.ndarray], texts: pa.Array) -> pa.Array:
    """The vectors of some texts, which never become Python numbers; NULL for a NULL text."""
    given = texts.is_valid()
    known = texts.filter(given).to_pylist()
    if not known:
        return pa.nulls(len(texts), VECTOR)
    vectors = np.asarray(encoder(known), np.float32)
    ends = np.cumsum(np.r_[0, given.to_numpy(zero_copy_only=False)]) * vectors.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(vectors.ravel()), mask=texts.is_null())


def embed_column(text: Column | str, encoder_factory: Callable[[], Callable] | None = None) -> Column:
    """An array<float> column with the encoding of `text` (NULL text gives NULL)."""
    factory = encoder_factory or hashing_encoder

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = factory()
        for texts in batches:
            parts = [encoded(enc, texts.slice(low, TEXTS_AT_ONCE)) for low in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else pa.array([], VECTOR)

    t = F.col(text) if isinstance(text, str) else text
    return encode(t)


def embed(df: DataFrame, text_col: str, out_col: str = "embedding",
          encoder_factory: Callable[[], Callable] | None = None) -> DataFrame:
    return df.withColumn(out_col, embed_column(text_col, encoder_factory))
