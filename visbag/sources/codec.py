"""Decoding of landed image bytes (PNG and 24-bit BMP) for use inside tasks.

A landed file arrives as a ``content`` binary column, so Spark's ``image``
source (which reads paths) does not apply; this helper decodes the bytes of
one file. It is called per row inside ``mapInArrow`` tasks. Only complete
images decode: every PNG chunk must carry a valid CRC, the compressed
stream must inflate to exactly the expected size and the file must end with
``IEND``; a BMP must hold its whole pixel array.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# PNG colour types: samples per pixel at 8 bits (3 is a palette index).
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Channels reported for each PNG colour type (grey with alpha reads as grey,
# a palette image as colour).
_PNG_REPORTED = {0: 1, 2: 3, 3: 3, 4: 1, 6: 4}


class DecodeError(ValueError):
    """The bytes are not a complete image in a supported format."""


def sniff_format(content: bytes | None, length: int | None = None) -> str:
    """'empty', 'png', 'bmp', 'pgm' or 'other' from the leading bytes."""
    if not content:
        return "empty"
    if content[:8] == PNG_SIGNATURE:
        return "png"
    if content[:2] == b"BM":
        return "bmp"
    if content[:2] == b"P5":
        return "pgm"
    return "other"


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    expected = height * (stride + 1)
    if len(raw) != expected:
        raise DecodeError("pixel data has the wrong size")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    filters = rows[:, 0]
    data = rows[:, 1:].astype(np.int32)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        f = filters[y]
        line = data[y]
        if f == 0:
            cur = line
        elif f == 2:
            cur = (line + prev) & 0xFF
        elif f == 1:
            cur = line.copy()
            for c in range(bpp):
                cur[c::bpp] = np.cumsum(line[c::bpp]) & 0xFF
        elif f in (3, 4):
            cur = np.zeros(stride, dtype=np.int32)
            for x in range(stride):
                a = cur[x - bpp] if x >= bpp else 0
                b = prev[x]
                if f == 3:
                    cur[x] = (line[x] + ((a + b) >> 1)) & 0xFF
                else:
                    c = prev[x - bpp] if x >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                    cur[x] = (line[x] + pred) & 0xFF
        else:
            raise DecodeError("unknown filter type")
        out[y] = cur
        prev = cur
    return out.astype(np.uint8)


def decode_png(content: bytes, with_pixels: bool = True):
    """Decode an 8-bit, non-interlaced PNG (grey, grey with alpha, palette,
    RGB or RGBA) after checking every chunk's CRC."""
    pos = 8
    header = None
    palette = None
    idat = []
    ended = False
    while pos + 8 <= len(content):
        (length,) = struct.unpack(">I", content[pos : pos + 4])
        kind = content[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > len(content):
            raise DecodeError("truncated chunk")
        data = content[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", content[pos + 8 + length : end])
        if zlib.crc32(kind + data) & 0xFFFFFFFF != crc:
            raise DecodeError("bad chunk checksum")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended or not idat:
        raise DecodeError("incomplete PNG")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or colour not in _PNG_CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise DecodeError("unsupported PNG layout")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError("corrupt pixel stream") from exc
    if colour == 3 and palette is None:
        raise DecodeError("palette image without a palette")
    bpp = _PNG_CHANNELS[colour]
    pixels = None
    # Palette images are always expanded, so that an index outside the
    # palette makes the file undecodable whether or not pixels are wanted.
    if with_pixels or colour == 3:
        flat = _unfilter(raw, width, height, bpp).reshape(height, width, bpp)
        if colour == 3:
            index = flat[:, :, 0]
            if index.max(initial=0) >= len(palette):
                raise DecodeError("palette index out of range")
            flat = palette[index]
        pixels = flat if with_pixels else None
    else:
        stride = width * bpp + 1
        if len(raw) != height * stride:
            raise DecodeError("pixel data has the wrong size")
        if max(raw[::stride], default=0) > 4:
            raise DecodeError("unknown filter type")
    return width, height, _PNG_REPORTED[colour], "rgb" if colour in (2, 3, 6) else "grey", pixels


def decode_bmp(content: bytes, with_pixels: bool = True):
    """Decode an uncompressed 24-bit BMP, bottom-up or top-down."""
    if len(content) < 54:
        raise DecodeError("truncated BMP header")
    offset = struct.unpack("<I", content[10:14])[0]
    header_size, width, height, planes, bits, compression = struct.unpack("<IiiHHI", content[14:34])
    if header_size < 40 or planes != 1 or bits != 24 or compression != 0 or width <= 0 or height == 0:
        raise DecodeError("unsupported BMP layout")
    rows = abs(height)
    stride = (width * 3 + 3) & ~3
    if offset + stride * rows > len(content):
        raise DecodeError("truncated BMP pixel array")
    pixels = None
    if with_pixels:
        data = np.frombuffer(content, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
        bgr = data[:, : width * 3].reshape(rows, width, 3)
        if height > 0:
            bgr = bgr[::-1]
        pixels = bgr[:, :, ::-1]
    return width, rows, 3, "rgb", pixels


def decode(content: bytes | None, with_pixels: bool = True):
    """``(width, height, n_channels, kind, pixels)`` of a complete PNG or BMP
    (``pixels`` is ``height x width x channels`` uint8, RGB order); raises
    ``DecodeError`` for anything else."""
    kind = sniff_format(content)
    if kind == "png":
        return decode_png(bytes(content), with_pixels)
    if kind == "bmp":
        return decode_bmp(bytes(content), with_pixels)
    raise DecodeError(f"not a supported image ({kind})")


def to_grey(pixels: np.ndarray, kind: str) -> np.ndarray:
    """One float band in [0, 1]: grey ``v / 255``; colour
    ``(0.299 R + 0.587 G + 0.114 B) / 255``; alpha ignored."""
    if kind == "grey":
        return pixels[:, :, 0].astype(np.float32) / np.float32(255.0)
    rgb = pixels[:, :, :3].astype(np.float64)
    grey = (0.299 * rgb[:, :, 0] + 0.587 * rgb[:, :, 1] + 0.114 * rgb[:, :, 2]) / 255.0
    return grey.astype(np.float32)
