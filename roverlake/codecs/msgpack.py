"""The plain-value subset of MessagePack (nil, booleans, integers, floats,
strings, binary, arrays and maps), after the public format specification.

Extracted sample logs use only these types; extension types are rejected.
"""

from __future__ import annotations

import struct


class MessagePackError(ValueError):
    pass


def unpack(blob: bytes):
    """Decode one MessagePack value that fills ``blob``."""
    value, end = _decode(memoryview(blob), 0)
    if end != len(blob):
        raise MessagePackError(f"{len(blob) - end} trailing bytes")
    return value


def _decode(b: memoryview, i: int):
    if i >= len(b):
        raise MessagePackError("truncated")
    t = b[i]
    i += 1
    if t <= 0x7F:
        return t, i
    if t >= 0xE0:
        return t - 0x100, i
    if 0xA0 <= t <= 0xBF:
        return _text(b, i, t & 0x1F)
    if 0x90 <= t <= 0x9F:
        return _array(b, i, t & 0x0F)
    if 0x80 <= t <= 0x8F:
        return _map(b, i, t & 0x0F)
    if t == 0xC0:
        return None, i
    if t == 0xC2:
        return False, i
    if t == 0xC3:
        return True, i
    if t in _FIXED:
        fmt, size = _FIXED[t]
        if i + size > len(b):
            raise MessagePackError("truncated")
        return struct.unpack_from(fmt, b, i)[0], i + size
    if t in _LENGTHS:
        kind, fmt, size = _LENGTHS[t]
        if i + size > len(b):
            raise MessagePackError("truncated")
        n = struct.unpack_from(fmt, b, i)[0]
        i += size
        if kind == "str":
            return _text(b, i, n)
        if kind == "bin":
            if i + n > len(b):
                raise MessagePackError("truncated")
            return bytes(b[i:i + n]), i + n
        if kind == "array":
            return _array(b, i, n)
        return _map(b, i, n)
    raise MessagePackError(f"unsupported type byte 0x{t:02x}")


def _text(b: memoryview, i: int, n: int):
    if i + n > len(b):
        raise MessagePackError("truncated")
    return bytes(b[i:i + n]).decode("utf-8"), i + n


def _array(b: memoryview, i: int, n: int):
    out = []
    for _ in range(n):
        v, i = _decode(b, i)
        out.append(v)
    return out, i


def _map(b: memoryview, i: int, n: int):
    out = {}
    for _ in range(n):
        k, i = _decode(b, i)
        v, i = _decode(b, i)
        out[k] = v
    return out, i


# Type bytes of fixed-size numbers: struct format (big-endian) and size.
_FIXED = {
    0xCA: (">f", 4), 0xCB: (">d", 8),
    0xCC: (">B", 1), 0xCD: (">H", 2), 0xCE: (">I", 4), 0xCF: (">Q", 8),
    0xD0: (">b", 1), 0xD1: (">h", 2), 0xD2: (">i", 4), 0xD3: (">q", 8),
}

# Type bytes of length-prefixed values: kind, length format and size.
_LENGTHS = {
    0xD9: ("str", ">B", 1), 0xDA: ("str", ">H", 2), 0xDB: ("str", ">I", 4),
    0xC4: ("bin", ">B", 1), 0xC5: ("bin", ">H", 2), 0xC6: ("bin", ">I", 4),
    0xDC: ("array", ">H", 2), 0xDD: ("array", ">I", 4),
    0xDE: ("map", ">H", 2), 0xDF: ("map", ">I", 4),
}


def pack(value) -> bytes:
    """Encode a value of the plain subset (floats as float64)."""
    out = bytearray()
    _encode(value, out)
    return bytes(out)


def _encode(v, out: bytearray) -> None:
    if v is None:
        out.append(0xC0)
    elif v is True:
        out.append(0xC3)
    elif v is False:
        out.append(0xC2)
    elif isinstance(v, int):
        _encode_int(v, out)
    elif isinstance(v, float):
        out.append(0xCB)
        out += struct.pack(">d", v)
    elif isinstance(v, str):
        data = v.encode("utf-8")
        _header(len(data), out, 0xA0, 31, (0xD9, 0xDA, 0xDB))
        out += data
    elif isinstance(v, (bytes, bytearray)):
        _header(len(v), out, None, 0, (0xC4, 0xC5, 0xC6))
        out += v
    elif isinstance(v, (list, tuple)):
        _header(len(v), out, 0x90, 15, (None, 0xDC, 0xDD))
        for x in v:
            _encode(x, out)
    elif isinstance(v, dict):
        _header(len(v), out, 0x80, 15, (None, 0xDE, 0xDF))
        for k, x in v.items():
            _encode(k, out)
            _encode(x, out)
    else:
        raise MessagePackError(f"cannot encode {type(v).__name__}")


def _encode_int(v: int, out: bytearray) -> None:
    if 0 <= v <= 0x7F:
        out.append(v)
    elif -32 <= v < 0:
        out.append(v + 0x100)
    elif 0 <= v < 1 << 64:
        out.append(0xCF)
        out += struct.pack(">Q", v)
    elif -(1 << 63) <= v < 0:
        out.append(0xD3)
        out += struct.pack(">q", v)
    else:
        raise MessagePackError("integer out of range")


def _header(n: int, out: bytearray, fix_base, fix_max: int, codes) -> None:
    if fix_base is not None and n <= fix_max:
        out.append(fix_base | n)
    elif codes[0] is not None and n <= 0xFF:
        out.append(codes[0])
        out.append(n)
    elif n <= 0xFFFF:
        out.append(codes[1])
        out += struct.pack(">H", n)
    else:
        out.append(codes[2])
        out += struct.pack(">I", n)


def check(blob: bytes) -> None:
    """Walk one whole value without building it; raise MessagePackError
    (or UnicodeDecodeError) where ``unpack`` would."""
    b = memoryview(blob)
    end = _skip(b, 0)
    if end != len(b):
        raise MessagePackError(f"{len(b) - end} trailing bytes")


def iter_map_arrays(blob: bytes, wanted=None):
    """Yield ``(key, index, element)`` for every element of every list in
    the top-level map of ``blob``, decoding one element at a time; with
    ``wanted``, other entries are stepped over without being built.
    Values that are not lists are ignored.  Call :func:`check` first when
    a malformed file must yield nothing at all."""
    b = memoryview(blob)
    n, i = container_header(b, 0, "map")
    for _ in range(n):
        key, i = _decode(b, i)
        if wanted is not None and key != wanted:
            i = _skip(b, i)
            continue
        if not _is_array(b[i]):
            i = _skip(b, i)
            continue
        m, i = container_header(b, i, "array")
        for index in range(m):
            value, i = _decode(b, i)
            yield key, index, value


def _is_array(t: int) -> bool:
    return 0x90 <= t <= 0x9F or t in (0xDC, 0xDD)


def container_header(b: memoryview, i: int, kind: str):
    if i >= len(b):
        raise MessagePackError("truncated")
    t = b[i]
    fix = (0x80, 0x8F) if kind == "map" else (0x90, 0x9F)
    if fix[0] <= t <= fix[1]:
        return t & 0x0F, i + 1
    if t in _LENGTHS and _LENGTHS[t][0] == kind:
        _, fmt, size = _LENGTHS[t]
        if i + 1 + size > len(b):
            raise MessagePackError("truncated")
        return struct.unpack_from(fmt, b, i + 1)[0], i + 1 + size
    raise MessagePackError(f"expected a {kind}, found type byte 0x{t:02x}")


def _skip(b: memoryview, i: int) -> int:
    if i >= len(b):
        raise MessagePackError("truncated")
    t = b[i]
    i += 1
    if t <= 0x7F or t >= 0xE0 or t in (0xC0, 0xC2, 0xC3):
        return i
    if 0xA0 <= t <= 0xBF:
        return _text(b, i, t & 0x1F)[1]
    if 0x90 <= t <= 0x9F:
        return _skip_items(b, i, t & 0x0F)
    if 0x80 <= t <= 0x8F:
        return _skip_items(b, i, 2 * (t & 0x0F))
    if t in _FIXED:
        size = _FIXED[t][1]
        if i + size > len(b):
            raise MessagePackError("truncated")
        return i + size
    if t in _LENGTHS:
        kind, fmt, size = _LENGTHS[t]
        if i + size > len(b):
            raise MessagePackError("truncated")
        n = struct.unpack_from(fmt, b, i)[0]
        i += size
        if kind == "str":
            return _text(b, i, n)[1]
        if kind == "bin":
            if i + n > len(b):
                raise MessagePackError("truncated")
            return i + n
        return _skip_items(b, i, n if kind == "array" else 2 * n)
    raise MessagePackError(f"unsupported type byte 0x{t:02x}")


def _skip_items(b: memoryview, i: int, n: int) -> int:
    for _ in range(n):
        i = _skip(b, i)
    return i


def _layout() -> list[tuple[int, int, int, int]]:
    """Per type byte: bytes that follow it, values that follow it, the width
    of a length after it, and the values per unit of that length (0: the
    length counts bytes).  A width of -1 marks the one unused type byte."""
    steps = [(0, 0, 0, 0)] * 256
    for t in range(16):
        steps[0x80 + t] = (0, 2 * t, 0, 0)
        steps[0x90 + t] = (0, t, 0, 0)
    for t in range(32):
        steps[0xA0 + t] = (t, 0, 0, 0)
    for t, (_, size) in _FIXED.items():
        steps[t] = (size, 0, 0, 0)
    for t, (kind, _, width) in _LENGTHS.items():
        steps[t] = (0, 0, width, {"array": 1, "map": 2}.get(kind, 0))
    for k in range(5):  # extensions of fixed size, and a byte for their kind
        steps[0xD4 + k] = (1 + (1 << k), 0, 0, 0)
    for k in range(3):
        steps[0xC7 + k] = (1, 0, 1 << k, 0)
    steps[0xC1] = (0, 0, -1, 0)
    return steps


_STEPS = _layout()


def value_end(blob: bytes, i: int, n: int = 1) -> int:
    """Where ``n`` values that start at ``i`` end, extensions included.
    Nothing is built and nesting costs no stack; a value that is cut off
    raises MessagePackError."""
    size = len(blob)
    while n:
        if i >= size:
            raise MessagePackError("truncated")
        follows, values, width, unit = _STEPS[blob[i]]
        i += 1 + follows
        n += values - 1
        if width:
            if width < 0:
                raise MessagePackError("unused type byte 0xc1")
            at = i - follows
            length = int.from_bytes(blob[at:at + width], "big")
            i += width
            if unit:
                n += unit * length
            else:
                i += length
    if i > size:
        raise MessagePackError("truncated")
    return i


def map_fields(blob: bytes, i: int, wanted) -> dict:
    """The ``wanted`` fields of the map at ``i``; others are stepped over.  A
    field that holds an extension or a string that is not UTF-8 is left out."""
    n, i = container_header(blob, i, "map")
    found = {}
    for _ in range(n):
        value = value_end(blob, i)
        end = value_end(blob, value)
        try:
            key, _ = _decode(blob, i)
            if isinstance(key, str) and key in wanted:
                found[key], _ = _decode(blob, value)
        except (MessagePackError, UnicodeDecodeError, RecursionError):
            pass
        i = end
    return found


def is_map(blob: bytes, i: int) -> bool:
    return 0x80 <= blob[i] <= 0x8F or blob[i] in (0xDE, 0xDF)


def list_header(n: int) -> bytes:
    """The bytes that open a list of ``n`` values."""
    out = bytearray()
    _header(n, out, 0x90, 15, (None, 0xDC, 0xDD))
    return bytes(out)


def kind_of(t: int) -> str:
    """What kind of value a type byte opens."""
    if t <= 0x7F or t >= 0xE0 or 0xCC <= t <= 0xD3:
        return "integer"
    if t in (0xCA, 0xCB):
        return "float"
    if t in _LENGTHS:
        return {"str": "string", "bin": "binary", "array": "list"}.get(_LENGTHS[t][0], "map")
    if t < 0xC0:
        return "map" if t < 0x90 else "list" if t < 0xA0 else "string"
    return {0xC0: "nil", 0xC2: "boolean", 0xC3: "boolean"}.get(t, "extension")
