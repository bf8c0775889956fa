"""Encoding and decoding of 16-bit PCM samples and WAV files."""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clipwatch.errors import RowError

MIN_SAMPLE_RATE = 8000
EQUAL_WEIGHTS = (0.5, 0.5)
_MAX_SAMPLE_RATE = 2**31 - 1
_WAVE_FORMAT_PCM = 1
_CHUNK_HEADER_FORMAT = "<4sI"
# Format tag, channels, sample rate, byte rate, block align, bits per sample.
_FMT_CHUNK_FORMAT = "<HHIIHH"


class AudioSource(NamedTuple):
    """A recording's format metadata and a ``fetch`` callback that reads a range of its unscaled mono samples."""

    rate: int
    channels: int
    n_samples: int
    fetch: Callable[[int, int], np.ndarray]

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the samples in ``[start, stop)``, clamping the range to the recording's bounds."""
        span = range(self.n_samples)[
            max(start, 0) : stop if stop is None else max(stop, 0)
        ]
        return self.fetch(span.start, span.stop) if span else np.empty(0)

    def spans(self, seconds: int) -> list[range]:
        """Split the sample indices into ranges of the given duration. The last may be shorter."""
        step = seconds * self.rate
        return [
            range(start, min(start + step, self.n_samples))
            for start in range(0, self.n_samples, step)
        ]


def downmix(
    interleaved: np.ndarray, channels: int, weights: tuple[float, float] = EQUAL_WEIGHTS
) -> np.ndarray:
    """Downmix stereo to mono using left and right channel weights. Mono passes through."""
    samples = interleaved.astype(np.float64)
    return (
        samples
        if channels == 1
        else weights[0] * samples[0::2] + weights[1] * samples[1::2]
    )


def quantize_pcm16(samples: np.ndarray) -> tuple[np.ndarray, int]:
    """Round half away from zero and clip to int16. Return the PCM samples and the number that were clipped."""
    rounded = np.trunc(samples + np.copysign(0.5, samples))
    clipped = np.clip(rounded, -32768, 32767)
    return clipped.astype("<i2"), int(np.count_nonzero(clipped != rounded))


def decode_wav(
    content: memoryview | bytes | None, weights: tuple[float, float] = EQUAL_WEIGHTS
) -> tuple[int, int, np.ndarray]:
    """Return a WAV file's sample rate, channel count and unscaled mono samples."""
    audio = open_wav(
        lambda start, stop: content[start:stop], len(content or b""), weights
    )
    return audio.rate, audio.channels, audio.read()


def open_wav(
    read: Callable[[int, int], memoryview | bytes],
    n_bytes: int,
    weights: tuple[float, float] = EQUAL_WEIGHTS,
) -> AudioSource:
    """Open a WAV file lazily through a byte-range ``read`` callback. Only the headers are read up front.

    A truncated capture declares more data than it contains, in which case the available samples are used.
    """

    def fetch(start: int, stop: int) -> np.ndarray:
        interleaved = np.frombuffer(
            read(offset + 2 * channels * start, offset + 2 * channels * stop), "<i2"
        )
        return downmix(interleaved, channels, weights)

    if not n_bytes:
        raise RowError("no content")
    header = bytes(read(0, min(n_bytes, 12)))
    if header[:4] != b"RIFF" or header[8:] != b"WAVE":
        raise RowError("not a RIFF/WAVE file")
    rate = channels = None
    offset = 20
    while offset <= n_bytes:
        chunk_id, chunk_size = struct.unpack(
            _CHUNK_HEADER_FORMAT, read(offset - 8, offset)
        )
        n_available = min(chunk_size, n_bytes - offset)
        if chunk_id == b"fmt ":
            rate, channels = _parse_fmt_chunk(
                read(
                    offset,
                    offset + min(n_available, struct.calcsize(_FMT_CHUNK_FORMAT)),
                )
            )
        elif chunk_id == b"data" and channels:
            if n_available < 2 * channels:
                raise RowError("no samples")
            return AudioSource(rate, channels, n_available // (2 * channels), fetch)
        offset += 8 + chunk_size + chunk_size % 2
    raise RowError("no data chunk" if channels else "no format chunk")


def _parse_fmt_chunk(body: memoryview | bytes) -> tuple[int, int]:
    if len(body) < struct.calcsize(_FMT_CHUNK_FORMAT):
        raise RowError("format chunk is cut short")
    encoding, channels, rate, _, _, bits = struct.unpack_from(_FMT_CHUNK_FORMAT, body)
    if encoding != _WAVE_FORMAT_PCM or bits != 16:
        raise RowError(f"not 16-bit PCM (encoding {encoding}, {bits} bits)")
    if channels not in (1, 2):
        raise RowError(f"{channels} channels")
    if not MIN_SAMPLE_RATE <= rate <= _MAX_SAMPLE_RATE:
        raise RowError(f"sample rate of {rate} Hz")
    return rate, channels


def encode_wav(pcm: bytes, rate: int) -> bytes:
    """Encode 16-bit little-endian PCM samples as a mono WAV file."""
    fmt_body = struct.pack(
        _FMT_CHUNK_FORMAT, _WAVE_FORMAT_PCM, 1, rate, 2 * rate, 2, 16
    )
    header = (
        b"WAVE" + struct.pack(_CHUNK_HEADER_FORMAT, b"fmt ", len(fmt_body)) + fmt_body
    )
    header += struct.pack(_CHUNK_HEADER_FORMAT, b"data", len(pcm))
    return (
        struct.pack(_CHUNK_HEADER_FORMAT, b"RIFF", len(header) + len(pcm))
        + header
        + pcm
    )
