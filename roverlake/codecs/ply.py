"""Vertex-only binary PLY (little-endian float32 x, y, z), after the public
PLY format description."""

from __future__ import annotations

import numpy as np

_HEADER = ("ply\nformat binary_little_endian 1.0\nelement vertex {n}\n"
           "property float x\nproperty float y\nproperty float z\nend_header\n")


def encode_ply(xyz: np.ndarray) -> bytes:
    pts = np.ascontiguousarray(np.asarray(xyz, dtype="<f4").reshape(-1, 3))
    return _HEADER.format(n=len(pts)).encode("ascii") + pts.tobytes()


def decode_ply(blob: bytes) -> np.ndarray:
    end = blob.index(b"end_header\n") + len(b"end_header\n")
    header = blob[:end].decode("ascii").splitlines()
    if "format binary_little_endian 1.0" not in header:
        raise ValueError("only binary little-endian PLY is supported")
    n = next(int(line.split()[2]) for line in header if line.startswith("element vertex"))
    return np.frombuffer(blob[end:end + 12 * n], dtype="<f4").reshape(n, 3)
