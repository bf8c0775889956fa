"""Reference implementations of the jobs that process WAV files and live audio chunks."""

import hashlib
import io
import math
import wave
from collections import Counter
from functools import cache, cached_property
from itertools import groupby
from statistics import median

import numpy as np

from tests.plain.frames import is_finite
from tests.plain.scoring import (
    Series,
    minute_peaks,
    compute_principal_axes,
    rank_top_peaks,
    score_lags,
)
from tests.plain.stores import StoreJobs, alert_fields, parse_name, result_path
from tests.plain.tables import EPOCH, SECOND, Row, group_by, format_timestamp


def read_wav(content):
    """Decode WAV bytes with the standard library. Return None for a file that the jobs should reject."""
    try:
        with wave.open(io.BytesIO(content or b"")) as file:
            rate = file.getframerate()
            channels = file.getnchannels()
            sample_width = file.getsampwidth()
            data = file.readframes(file.getnframes())
    except (wave.Error, EOFError, RuntimeError):
        return None
    if sample_width != 2 or channels > 2 or rate < 8000 or len(data) < 2 * channels:
        return None
    interleaved = np.frombuffer(data[: len(data) - len(data) % (2 * channels)], "<i2")
    return Row(
        rate=rate,
        channels=channels,
        samples=interleaved.reshape(-1, channels).mean(axis=1),
    )


def round_samples(samples):
    return np.sign(samples) * np.floor(np.abs(samples) + 0.5)


def digest(samples):
    return hashlib.sha256(samples.astype("<i2").tobytes()).hexdigest()


def level(samples):
    return float(np.sqrt(np.mean(samples**2)))


def get_hop_length(rate):
    return math.floor(rate / 100 + 0.5)


def split_into_frames(rate, samples):
    """Return the unpadded, pre-emphasised frames and the frame length to pad them to."""
    length = math.floor(rate / 40 + 0.5)
    emphasised = samples - 100 * np.append(0, samples[:-1])
    n_frames = 1 + math.ceil(max(len(samples) - length, 0) / get_hop_length(rate))
    return [
        emphasised[n * get_hop_length(rate) :][:length] for n in range(n_frames)
    ], length


@cache
def analysis_tables(rate, length):
    n_fft = next(2**n for n in range(9, 32) if 2**n >= length)
    angles = (
        2
        * np.pi
        * (np.outer(np.arange(length), np.arange(n_fft // 2 + 1)) % n_fft)
        / n_fft
    )
    mels = np.linspace(math.log(1 + 400 / 700), math.log(1 + rate / 1400), 28)
    bins = [math.floor((n_fft + 1) * 700 * (math.exp(mel) - 1) / rate) for mel in mels]
    filters = [
        [
            max(
                0,
                min(
                    (k - bins[m]) / (bins[m + 1] - bins[m]),
                    (bins[m + 2] - k) / (bins[m + 2] - bins[m + 1]),
                ),
            )
            for m in range(26)
        ]
        for k in range(n_fft // 2 + 1)
    ]
    return n_fft, np.cos(angles), np.sin(angles), np.array(filters)


def compute_cepstra(rate, samples):
    """Compute MFCCs directly from the DFT and DCT definitions, without an FFT."""
    unpadded_frames, length = split_into_frames(rate, samples)
    frames = np.array(
        [np.append(frame, np.zeros(length - len(frame))) for frame in unpadded_frames]
    )
    n_fft, cosines, sines, filters = analysis_tables(rate, length)
    power = ((frames @ cosines) ** 2 + (frames @ sines) ** 2) / n_fft
    log_mel = np.log(np.maximum(power @ filters, 2.0**-52))
    columns = [np.log(np.maximum(power.sum(axis=1), 2.0**-52))]
    for i in range(1, 13):
        coefficient = math.sqrt(2 / 26) * sum(
            log_mel[:, m] * math.cos(math.pi * i * (2 * m + 1) / 52) for m in range(26)
        )
        columns.append(coefficient * (1 + 11 * math.sin(math.pi * i / 22)))
    return Series(np.arange(len(frames)), np.column_stack(columns))


def build_signature(audio, start=0, length=8000):
    cepstra = compute_cepstra(
        audio.rate, audio.samples[start:][: length if length > 0 else None]
    )
    eigenvalues, axes = compute_principal_axes(cepstra.frames)
    return Row(frames=cepstra, axis=axes[0], self_score=round(float(eigenvalues[0]), 6))


def search(recording, signature):
    return minute_peaks(score_lags(recording, signature.frames, signature.axis))


class SoundJobs(StoreJobs):
    def readable(self, table_name):
        return {
            file.file_path: audio
            for file in self.table(table_name)
            if (audio := read_wav(file.file_bytes))
        }

    @cached_property
    def sounds(self):
        return self.readable("audio_files")

    @cached_property
    def clips(self):
        return self.readable("signature_files")

    @cached_property
    def recordings(self):
        valid_audio = {
            path: audio
            for path, audio in self.sounds.items()
            if "wav" in path and parse_name(path)
        }
        return {
            path: compute_cepstra(audio.rate, audio.samples)
            for path, audio in valid_audio.items()
        }

    def decode_audio(self):
        rows = [
            (f.file_path, False, *[None] * 5)
            for f in self.table("audio_files")
            if f.file_path not in self.sounds
        ]
        return rows + [
            (
                path,
                True,
                audio.rate,
                audio.channels,
                len(audio.samples),
                max(abs(audio.samples)),
                level(audio.samples),
            )
            for path, audio in self.sounds.items()
        ]

    def frame_recordings(self):
        rows = []
        for path, audio in self.sounds.items():
            frames, length = split_into_frames(audio.rate, audio.samples)
            rows += [
                (path, n, n * get_hop_length(audio.rate), length - len(f), float(f @ f))
                for n, f in enumerate(frames)
            ]
        return rows

    def mfcc_features(self):
        return [
            (path, frame_idx, *frame)
            for path, audio in self.sounds.items()
            for frame_idx, frame in enumerate(
                compute_cepstra(audio.rate, audio.samples).frames.tolist()
            )
        ]

    def dead_air(self):
        rows = []
        for path, audio in self.sounds.items():
            start = 0
            for is_silent, run in groupby((abs(audio.samples) <= 16).tolist()):
                length = len(list(run))
                if is_silent and length >= audio.rate:
                    rows.append(
                        (
                            path,
                            start,
                            length,
                            length / audio.rate,
                            length == len(audio.samples),
                        )
                    )
                start += length
        return rows

    def match_signatures(self):
        signatures = {
            path: build_signature(audio) for path, audio in self.clips.items()
        }
        return [
            (path, signature_path, rank, parse_name(path)[1], *peak)
            for path, recording in self.recordings.items()
            for signature_path, signature in signatures.items()
            for rank, peak in rank_top_peaks(search(recording, signature))
        ]

    def signature_confusion(self):
        rows = []
        for played_path, audio in self.clips.items():
            for path, signature in (
                (path, build_signature(clip)) for path, clip in self.clips.items()
            ):
                lag, _, _, score = search(
                    compute_cepstra(audio.rate, audio.samples), signature
                )[0]
                is_confusable = (
                    played_path != path
                    and signature.self_score > 0
                    and score > signature.self_score / 2
                )
                rows.append(
                    (played_path, path, lag, score, signature.self_score, is_confusable)
                )
        return rows

    def choose_clip_start(self):
        rows = []
        for path, audio in self.clips.items() if self.recordings else []:
            candidates = []
            for start in [0, *range(1600, len(audio.samples) - 7999, 1600)]:
                signature = build_signature(audio, start)
                top_scores = [
                    search(recording, signature)[0][3]
                    for recording in self.recordings.values()
                ]
                candidates.append((start, signature.self_score, median(top_scores)))
            best_candidate = max(
                candidates, key=lambda candidate: candidate[1] - candidate[2]
            )
            rows += [
                (path, *candidate, candidate == best_candidate)
                for candidate in candidates
            ]
        return rows

    def load_signatures(self):
        stored_paths = {file.file_path for file in self.table("signature_files")}
        rows = []
        for name, m in self.missions.items():
            clip_info = (
                "unreadable" if m.signature_path in stored_paths else "missing",
                None,
                None,
                None,
            )
            if audio := self.clips.get(m.signature_path):
                clip = audio.samples[m.clip_start :][
                    : m.clip_length if m.clip_length > 0 else None
                ]
                clip_info = (
                    ("ok", audio.rate, len(clip), level(clip))
                    if len(clip)
                    else ("empty", None, None, None)
                )
            rows.append((name, m.signature_path, *clip_info))
        return rows

    @cached_property
    def mission_signatures(self):
        usable = [
            self.missions[row[0]] for row in self.load_signatures() if row[2] == "ok"
        ]
        return {
            m.name: build_signature(
                self.clips[m.signature_path], m.clip_start, m.clip_length
            )
            for m in usable
        }

    def mission_hits(self, mission, path, recording):
        recorded_at = parse_name(path)[1]
        return [
            (
                mission.name,
                path,
                rank,
                recorded_at,
                *peak,
                *alert_fields(mission, recorded_at, *peak[1:])[1:],
            )
            for rank, peak in rank_top_peaks(
                search(recording, self.mission_signatures[mission.name])
            )
        ]

    @cached_property
    def mission_pass(self):
        """Return (mission, path, status, hits) for every file routed to a mission."""
        outcomes = []
        for path in (file.file_path for file in self.table("audio_files")):
            for mission in self.watchers(path):
                status_checks = {
                    "bad_name": not parse_name(path),
                    "skipped": (mission.name, *(parse_name(path) or ()))
                    in self.processed,
                    "bad_signature": mission.name not in self.mission_signatures,
                    "bad_audio": path not in self.sounds,
                }
                status = next(
                    (status for status, applies in status_checks.items() if applies),
                    "scored",
                )
                hits = (
                    self.mission_hits(mission, path, self.recordings[path])
                    if status == "scored"
                    else []
                )
                outcomes.append((mission, path, status, hits))
        return outcomes

    def run_missions(self):
        return [hit for *_, hits in self.mission_pass for hit in hits]

    def repeat_mission_passes(self):
        def summarise_hits(hits):
            return (
                (len(hits), hits[0][4], hits[0][7], len(self.alerts_among(hits)))
                if hits
                else [None] * 4
            )

        attempts = (outcome for outcome in self.mission_pass if outcome[2] != "skipped")
        return [
            (1, m.name, path, status, m.threshold, *summarise_hits(hits))
            for m, path, status, hits in attempts
        ]

    def reject_change_log(self):
        rejected = (
            outcome for outcome in self.mission_pass if outcome[2].startswith("bad_")
        )
        return [
            (m.name, path, 1, "opened", status, None, True)
            for m, path, status, _ in rejected
        ]

    def settle_upload_notices(self):
        outcomes = {(m.name, path): outcome for m, path, *outcome in self.mission_pass}
        entries = []
        rows = []
        for m, f in ((m, f) for m, f in self.routed if f.name):
            fallback = (
                "skipped" if (m.name, *f.name) in self.processed else "missing",
                [],
            )
            entries.append(
                (
                    (m.name, f.name[0], f.name[1].date()),
                    *outcomes.get((m.name, f.file_path), fallback),
                )
            )
        for key, group in group_by(entries, lambda entry: entry[0]).items():
            counts = [
                sum(s.startswith(prefix) for _, s, _ in group)
                for prefix in ("skipped", "missing", "scored", "bad_")
            ]
            hits = [hit for *_, hits in group for hit in hits]
            max_score = max((hit[7] for hit in hits), default=None)
            rows.append(
                (
                    *key,
                    *counts,
                    len(hits),
                    len(self.alerts_among(hits)),
                    max_score,
                    not any(counts[1::2]),
                )
            )
        return rows

    def rescore_stale_results(self):
        stale_keys = {row[:3] for row in self.stale_results()}
        return [
            (*hit[:-1], hit[-1] is not None)
            for path, recording in self.recordings.items()
            for mission in self.watchers(path)
            if (mission.name, *parse_name(path)) in stale_keys
            and mission.name in self.mission_signatures
            for hit in self.mission_hits(mission, path, recording)
        ]

    def rate_mismatches(self):
        recording_counts = Counter(
            (
                m.name,
                f.name[0],
                self.clips[m.signature_path].rate,
                self.recorder(f.name[0])[0],
            )
            for m, f in self.routed
            if f.name and m.signature_path in self.clips
        )
        return [
            (*key, count) for key, count in recording_counts.items() if key[2] != key[3]
        ]

    def mission_pass_ledger(self):
        return [
            (
                m.name,
                path,
                status,
                *((result_path(m, path), len(hits)) if hits else (None, None)),
            )
            for m, path, status, hits in self.mission_pass
        ]

    @staticmethod
    def alerts_among(hits):
        return [(*hit[:2], hit[4], *hit[7:]) for hit in hits if hit[-1] is not None]

    def monitor_recordings(self):
        return self.alerts_among(self.run_missions())

    def resume_mission_pass(self):
        ledger = self.mission_pass_ledger()
        result_counts = Counter(
            mission for mission, _ in {(row[0], row[3]) for row in ledger if row[3]}
        )
        alert_counts = Counter(alert[0] for alert in self.monitor_recordings())
        reject_counts = Counter(row[0] for row in ledger if row[2].startswith("bad_"))
        return [
            (name, result_counts[name], alert_counts[name], reject_counts[name], 0)
            for name in self.missions
        ]

    def extract_alert_clips(self):
        rows = []
        for mission, path, lag, *_ in self.monitor_recordings():
            audio = self.sounds[path]
            indices = np.arange(-audio.rate, 2 * audio.rate) + lag * get_hop_length(
                audio.rate
            )
            valid_indices = indices[(indices >= 0) & (indices < len(audio.samples))]
            excerpt = round_samples(audio.samples[valid_indices])
            rows.append(
                (
                    mission,
                    path,
                    lag,
                    int(valid_indices[0]),
                    len(excerpt),
                    digest(excerpt),
                )
            )
        return rows

    @cached_property
    def chunks(self):
        chunks = {}
        for c in sorted(
            self.table("stream_chunks"), key=lambda c: (c.chunk_ts, c.chunk_id)
        ):
            has_valid_format = (c.sample_rate or 0) > 0 and c.channels in (1, 2)
            if (
                has_valid_format
                and is_finite(c.samples)
                and len(c.samples) % c.channels == 0
            ):
                mono = round_samples(
                    np.reshape(c.samples, (-1, c.channels)).mean(axis=1)
                )
                pcm = mono.clip(-32768, 32767)
                n_clamped = int((pcm != mono).sum())
                chunks[c.station, c.chunk_ts] = Row(
                    id=c.chunk_id, rate=c.sample_rate, pcm=pcm, n_clamped=n_clamped
                )
        return chunks

    def condition_chunks(self):
        return [
            (
                *key,
                c.id,
                c.rate,
                len(c.pcm),
                c.n_clamped,
                int(max(abs(c.pcm))),
                digest(c.pcm),
            )
            for key, c in self.chunks.items()
        ]

    @cached_property
    def segments(self):
        windowed_chunks = []
        for (station, timestamp), chunk in self.chunks.items():
            rate, segment_s, slide_s = self.recorder(station)
            epoch_s = (timestamp - EPOCH) // SECOND
            window_starts = [
                start
                for start in range(epoch_s - segment_s + 1, epoch_s + 1)
                if start % slide_s == 0
            ]
            windowed_chunks += [
                ((station, start, rate), chunk) for start in window_starts
            ]
        segments = []
        for (station, start, rate), group in group_by(
            windowed_chunks, lambda pair: pair[0]
        ).items():
            chunks, timestamp = [chunk for _, chunk in group], EPOCH + start * SECOND
            pcm = (
                np.concatenate([c.pcm for c in chunks])
                if all(c.rate == rate for c in chunks)
                else None
            )
            n_samples = sum(math.ceil(len(c.pcm) * rate / c.rate) for c in chunks)
            path = f"{station}/{station}_{format_timestamp(timestamp)}.wav"
            segments.append(
                (path, station, timestamp, rate, len(chunks), n_samples, pcm)
            )
        return segments

    def record_segments(self):
        return [
            (*metadata, pcm is None, None if pcm is None else digest(pcm))
            for *metadata, pcm in self.segments
        ]

    def live_audio_alerts(self):
        return [
            (*alert, alert[-1][:-3])
            for path, _, _, rate, _, _, pcm in self.segments
            for mission in self.watchers(path)
            if pcm is not None
            and parse_name(path)
            and mission.name in self.mission_signatures
            for alert in self.alerts_among(
                self.mission_hits(mission, path, compute_cepstra(rate, pcm))
            )
        ]
