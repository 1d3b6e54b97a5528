"""Cutting the text of a large JSON array into shorter arrays without parsing it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUOTE, _BACKSLASH, _COMMA = b'"\\,'
#: How much each byte outside a text adds to the nesting.
_NESTING = np.zeros(256, dtype=np.int64)
_NESTING[list(b"[{")], _NESTING[list(b"]}")] = 1, -1


def _closing_quotes(codes: np.ndarray, data: bytes, start: int) -> np.ndarray:
    """Places in the block of the quotes that open or close a text: those that no backslash escapes."""
    quotes, escaped = np.flatnonzero(codes == _QUOTE), []
    doubtful = np.frombuffer(data, np.uint8)[quotes + start - 1] == _BACKSLASH
    for n in np.flatnonzero(doubtful).tolist():
        at = before = int(quotes[n]) + start - 1
        while data[before] == _BACKSLASH:
            before -= 1
        if (at - before) % 2:
            escaped.append(n)
    return np.delete(quotes, escaped)


def _separators(data: bytes, block: int) -> Iterator[int]:
    """Places of the commas between the values of the outermost array.

    Blocks are scanned in turn; whether one begins inside a text, and how deep,
    is carried over from the block before it.
    """
    inside, depth = 0, 0
    for start in range(0, len(data), block):
        codes = np.frombuffer(data, np.uint8, min(block, len(data) - start), start)
        turns = np.zeros(len(codes), dtype=np.int64)
        turns[_closing_quotes(codes, data, start)] = 1
        texts = (np.cumsum(turns) + inside) % 2 == 1
        nesting = np.cumsum(np.where(texts, 0, _NESTING[codes])) + depth
        yield from (np.flatnonzero(~texts & (nesting == 1) & (codes == _COMMA)) + start).tolist()
        inside, depth = int(texts[-1]), int(nesting[-1])
    if inside or depth:
        raise ValueError("the JSON text ends too early")


def cut_array(data: bytes, most: int, block: int = 4 << 20) -> list[tuple[int, bytes]]:
    """A JSON array as shorter ones of at most ``most`` values, each with the values before it.

    Any other JSON text comes back whole.
    """
    text = data.strip(b" \t\r\n")
    if not text.startswith(b"[") or not text.endswith(b"]"):
        return [(0, data)]
    cuts = [0, *list(_separators(text, block))[most - 1 :: most], len(text) - 1]
    return [(n * most, b"[" + text[a + 1 : b] + b"]") for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
