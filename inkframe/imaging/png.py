"""Decode PNG bytes into an 8-bit gray pixel grid with NumPy and zlib.

Handles all bit depths, colour types and row filters, with and without interlacing. 16-bit
samples keep their high byte, and those of fewer than 8 bits are stretched to 0-255. Colour
becomes gray as round(0.299 R + 0.587 G + 0.114 B), halves up, computed in integers; alpha is
ignored. Anything else (empty, truncated, not a PNG) raises :class:`ImageError` with a short reason.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
#: First column, first row, column step and row step of each pass of an interlaced image.
PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class ImageError(ValueError):
    """The bytes are not a decodable image; ``str(err)`` is the reason."""


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise ImageError("truncated")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length
    raise ImageError("truncated")


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    buf = np.frombuffer(raw, dtype=np.uint8)
    if buf.size < height * (stride + 1):
        raise ImageError("truncated")
    rows = buf[:height * (stride + 1)].reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        kind, line = rows[r, 0], rows[r, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            # Each byte adds the reconstructed byte bpp to its left: a running sum per channel.
            cur = line.astype(np.uint16).copy()
            for ch in range(bpp):
                cur[ch::bpp] = np.cumsum(cur[ch::bpp]) % 256
            cur = cur.astype(np.uint8)
        elif kind == 2:
            cur = (line.astype(np.uint16) + prior) % 256
            cur = cur.astype(np.uint8)
        elif kind in (3, 4):
            vals, up = line.tolist(), prior.tolist()
            cur_l = [0] * stride
            for i in range(stride):
                left = cur_l[i - bpp] if i >= bpp else 0
                if kind == 3:
                    pred = (left + up[i]) // 2
                else:
                    pred = _paeth(left, up[i], up[i - bpp] if i >= bpp else 0)
                cur_l[i] = (vals[i] + pred) % 256
            cur = np.array(cur_l, dtype=np.uint8)
        else:
            raise ImageError("bad filter")
        out[r] = cur
        prior = cur
    return out


def _samples(raw: bytes, at: int, shape: tuple[int, int, int], depth: int, stretch: bool) -> tuple[np.ndarray, int]:
    """The samples of one image or pass that begins at byte ``at``, as 8 bits each, and where it ends."""
    height, width, channels = shape
    stride = -(-width * channels * depth // 8)
    rows = _unfilter(raw[at:at + height * (stride + 1)], height, stride, max(1, channels * depth // 8))
    if depth == 16:
        rows = rows[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(rows, axis=1).reshape(height, -1, depth)
        rows = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)[:, :width]
        rows = rows * np.uint8(255 // (2 ** depth - 1)) if stretch else rows
    return rows.reshape(shape), at + height * (stride + 1)


def decode_gray(data: bytes | None) -> np.ndarray:
    """The image as a ``height x width`` uint8 array of gray levels; ImageError for anything malformed."""
    try:
        return _decode(data)
    except (struct.error, ValueError, IndexError, OverflowError, MemoryError) as err:
        raise err if isinstance(err, ImageError) else ImageError("malformed") from err


def _decode(data: bytes | None) -> np.ndarray:
    if not data:
        raise ImageError("empty")
    if not bytes(data[:8]) == SIGNATURE:
        raise ImageError("not a png")
    header, palette, idat = None, None, []
    for kind, body in _chunks(bytes(data)):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise ImageError("no header")
    width, height, depth, colour, _, _, interlace = header
    if depth not in DEPTHS.get(colour, ()) or interlace > 1 or width == 0 or height == 0:
        raise ImageError("bad header")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as err:
        raise ImageError("corrupt data") from err
    px, at = np.zeros((height, width, CHANNELS[colour]), np.uint8), 0
    for x, y, across, down in PASSES if interlace else ((0, 0, 1, 1),):
        part = px[y::down, x::across]
        if part.size:
            part[:], at = _samples(raw, at, part.shape, depth, stretch=colour != 3)
    if colour == 3:
        if palette is None or int(px.max()) >= len(palette):
            raise ImageError("bad palette")
        px = palette[px[:, :, 0]]
    return to_gray(px)


def to_gray(px: np.ndarray) -> np.ndarray:
    """Gray levels of a ``height x width x channels`` grid: gray, gray and alpha, RGB or RGBA."""
    if px.shape[2] in (1, 2):
        return np.ascontiguousarray(px[:, :, 0])
    rgb = px[:, :, :3].astype(np.int64)
    gray = (299 * rgb[:, :, 0] + 587 * rgb[:, :, 1] + 114 * rgb[:, :, 2] + 500) // 1000
    return gray.astype(np.uint8)


def encode_gray(img: np.ndarray) -> bytes:
    """A plain 8-bit gray PNG of ``img`` (used to write test images and exports)."""
    height, width = img.shape

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    raw = b"".join(b"\x00" + img[r].astype(np.uint8).tobytes() for r in range(height))
    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
