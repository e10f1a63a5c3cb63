"""Edit distances by Myers' bit vectors, on Python's whole numbers, which have no length limit."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Sequence

#: ASCII letters and digits stay; everything else in ASCII separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Characters of scripts that don't put spaces between words: each counts as a word.
UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")


def words_of(text: str) -> list[bytes]:
    """Lower-case words without punctuation; single characters in scripts without spaces."""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    return text.lower().encode().translate(WORD_BYTES).split()


def positions(pattern: Iterable[Hashable]) -> dict[Hashable, int]:
    """For each symbol, the bits of the positions at which a pattern has it."""
    masks: dict[Hashable, int] = {}
    for at, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << at
    return masks


def fewest_edits(masks: dict[Hashable, int], size: int, text: Iterable[Hashable], whole: bool = False) -> int:
    """Edits between a pattern and the closest stretch of `text`, or with `whole`, all of it."""
    everything, top = (1 << size) - 1, 1 << size >> 1
    plus, minus, edits, fewest = everything, 0, size, size
    for symbol in text:
        same = masks.get(symbol, 0)
        vertical = same | minus
        across = ((same & plus) + plus ^ plus) | same
        up, down = minus | ~(across | plus) & everything, plus & across
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1 | whole) & everything, down << 1 & everything
        plus, minus = down | ~(vertical | up) & everything, up & vertical
        fewest = min(fewest, edits)
    return edits if whole else fewest


def similarity(a: Sequence[Hashable], b: Sequence[Hashable]) -> float:
    """1 less the edits per symbol of the longer sequence."""
    longer = max(len(a), len(b))
    if not a or not b:
        return float(len(a) == len(b))
    return 1 - fewest_edits(positions(a), len(a), b, whole=True) / longer
