"""Decode PNG bytes on executors, for images stored in a binary column rather than as files."""

import struct
import zlib
from collections import defaultdict

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PALETTE_COLOR_TYPE = 3


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG into a BGR array of shape (height, width, 3), ignoring transparency.

    Return None unless the input is a complete, non-interlaced PNG with a bit depth of 8.
    """
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        chunks = _read_chunks(content)
        width, height, depth, color_type, _, _, interlace = struct.unpack(
            ">II5B", chunks[b"IHDR"]
        )
        if depth != 8 or interlace:
            return None
        lines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, -1
        )
        pixels = _unfilter(
            lines[:, 0], lines[:, 1:].reshape(height, width, CHANNELS[color_type])
        )
        if color_type == PALETTE_COLOR_TYPE:
            pixels = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                pixels[:, :, 0]
            ]
    except (struct.error, zlib.error, LookupError, ValueError):
        return None
    return pixels[:, :, [2, 1, 0] if pixels.shape[2] >= 3 else [0, 0, 0]]


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    chunks = defaultdict(bytearray)
    offset = len(SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] += content[offset + 8 : offset + 8 + size]
        offset += size + 12
    return chunks


def _unfilter(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters by adding each pixel's predictor to its residual.

    Pixels on the same anti-diagonal are independent, so each anti-diagonal is vectorised.
    """
    height, width, channels = residuals.shape
    pixels = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(diagonal - width + 1, 0), min(diagonal + 1, height))
        x = diagonal - y
        left, up, up_left = neighbors = np.stack(
            [pixels[y + 1, x], pixels[y, x + 1], pixels[y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - up_left - neighbors).argmin(axis=0), neighbors
        )
        predicted = np.choose(
            filter_types[y, None], [0, left, up, (left + up) >> 1, paeth]
        )
        pixels[y + 1, x + 1] = (residuals[y, x] + predicted) & 0xFF
    return pixels[1:, 1:].astype(np.uint8)
