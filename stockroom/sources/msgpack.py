"""Decoding MessagePack bytes, for record files read by Spark tasks.

Uses the ``msgpack`` package when it is installed.  Otherwise a small
decoder covers the types record files use: nil, booleans, integers, floats,
strings, binary, arrays and maps (extension types are refused).
"""

from __future__ import annotations

import struct

try:
    import msgpack as _msgpack
except ImportError:
    _msgpack = None


def unpack(data: bytes):
    """The one value encoded in ``data``."""
    if _msgpack is not None:
        return _msgpack.unpackb(data, raw=False, strict_map_key=False)
    value, end = _decode(data, 0)
    if end != len(data):
        raise ValueError("trailing bytes after the MessagePack value")
    return value


# format bytes of the fixed-width types, as the MessagePack format defines them
_FIXED = {
    0xC0: ("nil", 0),
    0xC2: ("false", 0),
    0xC3: ("true", 0),
    0xCA: (">f", 4),
    0xCB: (">d", 8),
    0xCC: (">B", 1),
    0xCD: (">H", 2),
    0xCE: (">I", 4),
    0xCF: (">Q", 8),
    0xD0: (">b", 1),
    0xD1: (">h", 2),
    0xD2: (">i", 4),
    0xD3: (">q", 8),
}
# format bytes followed by a length: (kind, width of the length)
_SIZED = {
    0xC4: ("bin", 1),
    0xC5: ("bin", 2),
    0xC6: ("bin", 4),
    0xD9: ("str", 1),
    0xDA: ("str", 2),
    0xDB: ("str", 4),
    0xDC: ("array", 2),
    0xDD: ("array", 4),
    0xDE: ("map", 2),
    0xDF: ("map", 4),
}
_LEN = {1: ">B", 2: ">H", 4: ">I"}


def _decode(b: bytes, i: int):
    t = b[i]
    i += 1
    if t <= 0x7F:
        return t, i
    if t >= 0xE0:
        return t - 0x100, i
    if 0xA0 <= t <= 0xBF:
        return _sized("str", t & 0x1F, b, i)
    if 0x90 <= t <= 0x9F:
        return _sized("array", t & 0x0F, b, i)
    if 0x80 <= t <= 0x8F:
        return _sized("map", t & 0x0F, b, i)
    if t in _FIXED:
        kind, width = _FIXED[t]
        if kind == "nil":
            return None, i
        if kind in ("false", "true"):
            return kind == "true", i
        return struct.unpack_from(kind, b, i)[0], i + width
    if t in _SIZED:
        kind, width = _SIZED[t]
        n = struct.unpack_from(_LEN[width], b, i)[0]
        return _sized(kind, n, b, i + width)
    raise ValueError(f"unsupported MessagePack type byte 0x{t:02x}")


def _sized(kind: str, n: int, b: bytes, i: int):
    if kind == "str":
        return b[i : i + n].decode("utf-8"), i + n
    if kind == "bin":
        return bytes(b[i : i + n]), i + n
    if kind == "array":
        out = []
        for _ in range(n):
            v, i = _decode(b, i)
            out.append(v)
        return out, i
    out = {}
    for _ in range(n):
        k, i = _decode(b, i)
        v, i = _decode(b, i)
        out[k] = v
    return out, i


def _skip(b: bytes, i: int) -> int:
    """Where the value that starts at ``i`` ends; nothing is decoded."""
    left = 1
    while left:
        t = b[i]
        i, left = i + 1, left - 1
        if 0xA0 <= t <= 0xBF:
            i += t & 0x1F
        elif 0x90 <= t <= 0x9F:
            left += t & 0x0F
        elif 0x80 <= t <= 0x8F:
            left += 2 * (t & 0x0F)
        elif t in _FIXED:
            i += _FIXED[t][1]
        elif t in _SIZED:
            kind, width = _SIZED[t]
            n = struct.unpack_from(_LEN[width], b, i)[0]
            i += width
            if kind in ("str", "bin"):
                i += n
            else:
                left += n if kind == "array" else 2 * n
        elif 0x7F < t < 0xE0:
            raise ValueError(f"unsupported MessagePack type byte 0x{t:02x}")
    return i


def cut_array(data: bytes, most: int) -> list[tuple[int, bytes]]:
    """An encoded array as shorter ones of at most ``most`` values, each with the values before it.

    Any other value comes back whole.
    """
    t = data[0]
    if 0x90 <= t <= 0x9F:
        n, at = t & 0x0F, 1
    elif t in (0xDC, 0xDD):
        width = _SIZED[t][1]
        n, at = struct.unpack_from(_LEN[width], data, 1)[0], 1 + width
    else:
        return [(0, data)]
    pieces = []
    for before in range(0, n, most):
        start, values = at, min(most, n - before)
        for _ in range(values):
            at = _skip(data, at)
        pieces.append((before, b"\xdd" + struct.pack(">I", values) + data[start:at]))
    if at != len(data):
        raise ValueError("the MessagePack value does not end with the data")
    return pieces or [(0, data)]
