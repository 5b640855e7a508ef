"""Layout of a raw sample log.

A log is one MessagePack map.  It names streams, each with the list of its
samples (maps), and for most streams an entry ``<stream>.meta`` with the
logger's time of every sample.  A file is walked once: that checks all of it
and tells where each sample lies, so samples can be read, or copied as they
are, one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from roverlake.codecs.msgpack import (MessagePackError, container_header, is_map, kind_of, list_header,
                                      map_fields, pack, unpack, value_end)

META = ".meta"


class StreamSamples(NamedTuple):
    """Sample k lies from bounds[k] to bounds[k + 1]; ``times`` may be shorter."""

    bounds: list[int]
    times: list


def read_log(blob: bytes) -> dict[str, StreamSamples]:
    """The streams of a log.  Anything but one whole map from names to lists of
    maps raises MessagePackError, whose text says why."""
    if not blob:
        raise MessagePackError("empty file")
    end = value_end(blob, 0)
    if end != len(blob):
        raise MessagePackError("bytes after the map" if is_map(blob, 0) else "not a map")
    if not is_map(blob, 0):
        raise MessagePackError("not a map")
    n, i = container_header(blob, 0, "map")
    bounds, times = {}, {}
    for _ in range(n):
        value = value_end(blob, i)
        name = _name(blob[i:value])
        if name.endswith(META):
            found = map_fields(blob, value, ("timestamps",)) if is_map(blob, value) else {}
            times[name[:-len(META)]] = found.get("timestamps")
            i = value_end(blob, value)
            continue
        try:
            many, i = container_header(blob, value, "array")
        except MessagePackError:
            raise MessagePackError(f"stream {name} is not a list") from None
        starts = [i]
        for _ in range(many):
            if not is_map(blob, i):
                raise MessagePackError(f"stream {name} has a sample that is not a map")
            i = value_end(blob, i)
            starts.append(i)
        bounds[name] = starts
    return {name: StreamSamples(b, t if isinstance(t := times.get(name), list) else []) for name, b in bounds.items()}


def _text(key: bytes) -> str:
    """A string value; bytes that are not UTF-8 become replacement characters."""
    skip = {0xD9: 2, 0xDA: 3, 0xDB: 5}.get(key[0], 1)
    return key[skip:].decode("utf-8", "replace")


def _name(key: bytes) -> str:
    if kind_of(key[0]) != "string":
        raise MessagePackError("a stream's name is not a string")
    return _text(key)


def sample_values(blob: bytes, i: int) -> Iterator[tuple[str, str, int | float | None]]:
    """Every value inside the sample at ``i``, at any depth: its path (map keys
    joined by '.', '[]' for a list element), its kind, and numbers as such."""
    n, i = container_header(blob, i, "map")
    open_values = [[n, "", True]]
    while open_values:
        top = open_values[-1]
        if not top[0]:
            open_values.pop()
            continue
        top[0] -= 1
        path = top[1] + "[]"
        if top[2]:
            end = value_end(blob, i)
            path = top[1] + (_text(blob[i:end]) if kind_of(blob[i]) == "string" else str(unpack(blob[i:end])))
            i = end
        kind = kind_of(blob[i])
        if kind in ("map", "list"):
            yield path, kind, None
            n, i = container_header(blob, i, "array" if kind == "list" else "map")
            open_values.append([n, path + ".", kind == "map"])
        else:
            end = value_end(blob, i)
            yield path, kind, unpack(blob[i:end]) if kind in ("integer", "float") else None
            i = end


def _whole(value) -> int | None:
    return value if type(value) is int and -(1 << 63) <= value < 1 << 63 else None


def sample_time(fields: dict, position: int, times: list) -> int | None:
    """Microseconds of a sample: the logger's time, else the sample's own."""
    logged = _whole(times[position]) if position < len(times) else None
    own = fields.get("time")
    return logged if logged is not None else _whole(own.get("microseconds")) if isinstance(own, dict) else None


def write_log(stream: str, samples: list[bytes], times: list) -> bytes:
    """A log of one stream, from samples as they lay in other logs."""
    head = b"\x82" + pack(stream) + list_header(len(samples))
    return head + b"".join(samples) + pack(stream + META) + pack({"type": stream, "timestamps": times})
