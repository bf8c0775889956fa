"""Builders for small input tables that cover edge cases.

All stations, adverts, messages and corrupted files are synthetic test data.
"""

import math
import struct
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import yaml

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us")
_FILE = {"file_path": _TEXT, "modified_at": _TIME}
_FRAME = {"frame_idx": _LONG, "features": pa.list_(pa.float64())}
COLUMNS = {
    "recorders": {
        "station": _TEXT,
        "sample_rate": _INT,
        "segment_s": _INT,
        "slide_s": _INT,
    },
    "stream_chunks": {
        "chunk_id": _LONG,
        "station": _TEXT,
        "chunk_ts": _TIME,
        "received_at": _TIME,
        "sample_rate": _INT,
        "channels": _INT,
        "samples": pa.list_(pa.float32()),
    },
    "audio_listing": {"file_path": _TEXT, "size_bytes": _LONG, "modified_at": _TIME},
    "audio_files": {**_FILE, "file_bytes": pa.binary()},
    "signature_files": {**_FILE, "file_bytes": pa.binary()},
    "mission_docs": {**_FILE, "yaml_text": _TEXT},
    "result_files": {**_FILE, "csv_text": _TEXT},
    "hit_reviews": {
        "review_id": _LONG,
        "result_path": _TEXT,
        "minute_bin": _LONG,
        "is_play": pa.bool_(),
        "reviewed_at": _TIME,
    },
    "alert_queue": {"message_id": _LONG, "sent_at": _TIME, "message_body": _TEXT},
    "alert_archive": {"message_id": _LONG, "archived_at": _TIME, "message_body": _TEXT},
    "feature_frames": {"series_id": _TEXT, **_FRAME},
    "signature_frames": {"signature_id": _TEXT, **_FRAME},
    "events": {
        "event_id": _LONG,
        "ts": _TIME,
        "event_type": _TEXT,
        "value": pa.float64(),
    },
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
}

# This timestamp falls in a daylight saving time gap in the test session's time zone.
T0 = datetime(2024, 3, 10, 2, 30)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def make_recording_path(station, seconds, suffix=".wav", folder=None):
    return f"{folder or station}/{station}_{at(seconds):%Y-%m-%d_%H-%M-%S}{suffix}"


def write_tables(folder, **tables):
    """Append rows to each named table under ``folder`` as a new Parquet file, and return the folder path."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(COLUMNS[name])), part_file
        )
    return str(folder)


def write_file(folder, path, content):
    file = Path(folder, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content.encode() if isinstance(content, str) else content)
    return file


def wav(
    samples, rate=8000, channels=1, bits=16, encoding=1, extra_chunk=b"", declared=None
):
    data = np.asarray(samples).round().astype("<i2").tobytes()
    fmt_chunk = struct.pack(
        "<HHIIHH",
        encoding,
        channels,
        rate,
        rate * channels * bits // 8,
        channels * bits // 8,
        bits,
    )
    size = len(data) if declared is None else declared
    header = (
        b"WAVEfmt "
        + struct.pack("<I", 16)
        + fmt_chunk
        + extra_chunk
        + b"data"
        + struct.pack("<I", size)
    )
    return b"RIFF" + struct.pack("<I", len(header) + size) + header + data


def make_jingle(seed, rate=8000, seconds=1.25):
    """Return the samples of a non-repeating sequence of random tones."""
    frequencies = np.random.default_rng(seed).uniform(500, 3500, 16)
    time = np.arange(int(rate * seconds)) / rate
    return 9000 * np.sin(
        2 * np.pi * frequencies[(time / seconds * 16).astype(int)] * time
    )


def make_programme(seed, seconds, plays=(), rate=8000):
    """Return low-amplitude noise with a jingle mixed in for each (seed, start second) in ``plays``."""
    samples = np.random.default_rng(seed).normal(0, 60, int(rate * seconds))
    for jingle_seed, start_s in plays:
        start = round(start_s * rate)
        clip = make_jingle(jingle_seed, rate)
        trimmed_clip = clip[max(-start, 0) : len(samples) - start]
        samples[max(start, 0) :][: len(trimmed_clip)] += trimmed_clip
    return samples


def mission(
    name,
    clip="clips/bank.wav",
    threshold=300,
    prefix="alfa",
    results=None,
    offset=None,
    text=None,
    **trim_options,
):
    document = {
        "name": name,
        "signature": {"file": clip, "score_thresh": threshold, **trim_options},
        "input": {"path": prefix, "timeadj": offset},
        "result": {"path": results or f"{name}/csv"},
        "message": {"text": text or f"#{name} heard"},
    }
    return yaml.safe_dump({"mission": document}, allow_unicode=True)


# The default mission clip and a recording that contains it.
CLIP_ROWS = [("clips/bank.wav", T0, wav(make_jingle(1)))]
JINGLE_PLAY_WAV = wav(make_programme(0, 2, [(1, 0.3)]))


def _make_signature_files():
    clips = {
        "clips/bank.wav": wav(make_jingle(1)),
        "clips/cafe stereo.wav": wav(
            np.repeat(make_jingle(2), 2) + [0, 1] * 10000, channels=2
        ),
        "clips/wide.wav": wav(make_jingle(3, 16000, 0.6), 16000),
        "clips/silent.wav": wav(np.zeros(3000)),
        "clips/damaged.wav": wav(make_jingle(1))[:30],
    }
    return [(path, at(5200), content) for path, content in clips.items()]


def _make_mission_docs():
    documents = [
        mission("bank", threshold=1),
        mission("bank", offset=2),
        mission(
            "cafe",
            "clips/cafe stereo.wav",
            "250.5",
            "alfa/",
            offset="-5",
            text="café @ noon 📻",
        ),
        mission(
            "pooled-a",
            prefix="bravo",
            results="pooled",
            sample_start=800,
            sample_ln=5000,
        ),
        mission("pooled-b", "clips/wide.wav", 0, "bravo", "pooled", sample_ln=0),
        mission("../odd name", "clips/silent.wav", -1, "charlie", "../outside/"),
        mission("lost", "clips/withdrawn.wav", prefix="bravo/"),
        mission("damaged", "clips/damaged.wav", prefix="alfa2"),
        mission("late", prefix="charlie", sample_start=2**31 - 1),
        mission("idle", prefix="ALFA%"),
        "mission: {name: flow, signature: {file: clips/bank.wav, score_thresh: 3e2}, input: {path: d},\r\n"
        "  result: {path: flow}, message: {text: ' padded '}, unknown: [1]}  # made up\r\n",
        mission("bank", threshold=math.nan),
        mission("wordy", threshold="high"),
        mission("truthy", threshold=True),
        mission("halfway", offset=5.5),
        mission("backwards", sample_start=-1),
        mission(2024),
        "mission:\n  name:\n  signature:\n",
        "mission:\n\tname: tabs\n",
        "mission:\n  name: 2024-13-45\n",
        "- a list\n",
        "",
        None,
    ]
    return [
        (f"missions/{n:02}.yaml", at(n // 2), text) for n, text in enumerate(documents)
    ]


def _make_audio_files():
    quiet_samples = np.concatenate(
        [
            make_programme(5, 0.3),
            np.full(8000, 16),
            [17],
            np.zeros(7999),
            [-17],
            np.zeros(9000),
        ]
    )
    files = {
        make_recording_path("alfa", 0): wav(
            make_programme(1, 62, [(1, 12.21), (2, 30), (1, 60.2)])
        ),
        make_recording_path("alfa", 60): wav(
            make_programme(2, 2, [(1, 0.2)]), extra_chunk=b"LIST\x03\0\0\0abc\0"
        ),
        make_recording_path("alfa", 60, folder="alfa/réenvoi"): wav(
            make_programme(3, 2, [(1, -0.1)]), declared=10**6
        )
        + b"\x01",
        make_recording_path("alfa", 120, "__mono.wav"): wav(
            np.repeat(make_programme(4, 2, [(2, 0.5)]), 2) + [0, 1] * 16000, channels=2
        ),
        make_recording_path("alfa", 3600): wav(make_programme(6, 2, [(1, 0.3)])),
        make_recording_path("alfa", 180, ".pcm", "alfa/wav"): wav(
            make_programme(7, 1.5, [(1, 0.1)])
        ),
        "alfa2/alfa2_2024-3-10_2-5-0.wav.tmp": wav(quiet_samples),
        make_recording_path("bravo", 0): wav(
            make_programme(8, 1.5, [(3, 0.4)], 16000), 16000
        ),
        make_recording_path("bravo", 55): wav(
            make_programme(9, 0.4, rate=44100), 44100
        ),
        make_recording_path("bravo", 110): wav(
            make_programme(10, 0.7, rate=11025), 11025
        ),
        make_recording_path("charlie", 0): wav(np.zeros(9000)),
        make_recording_path("charlie", 55): wav([32767, -32768, 5]),
        make_recording_path("alfa", 240, ".WAV"): wav(make_programme(11, 0.2)),
        "alfa/alfa_2024-02-30_00-00-00.wav": wav(make_programme(12, 0.2)),
        make_recording_path("alfa", 300): None,
        make_recording_path("alfa", 301): b"",
        make_recording_path("alfa", 302): b"<html>not audio</html>",
        make_recording_path("alfa", 303): wav([]),
        make_recording_path("alfa", 304): wav([1, 2], bits=8),
        make_recording_path("alfa", 305): wav([1, 2], rate=7999),
        make_recording_path("alfa", 306): wav([1, 2, 3], channels=3),
        make_recording_path("alfa", 307): wav([1], channels=2),
        make_recording_path("alfa", 308): wav([1, 2], encoding=3),
    }
    return [
        (path, at(-(10**8) * n), content)
        for n, (path, content) in enumerate(files.items())
    ]


def _make_stream_chunks():
    feed = make_programme(20, 9, [(1, 3.1), (2, 6.4)]).reshape(9, -1)
    chunks = [
        ("alfa", second, 8000, 1, samples)
        for second, samples in enumerate(feed)
        if second != 1
    ]
    chunks += [
        (
            "bravo",
            1799 + n / 2,
            8000,
            2,
            np.repeat(make_programme(n, 0.5, [(1, -n / 2)]), 2),
        )
        for n in range(4)
    ]
    chunks += [
        ("alfa", 2, 8000, 1, make_programme(21, 1)),
        ("alfa", 2, 8000, 1, [math.nan]),
        (
            "charlie",
            0,
            8000,
            1,
            [0.5, -0.5, 1.5, 2.5, 32767.4, 32767.5, -32768.4, -40000],
        ),
        ("charlie", 1.000001, 8000, 2, [1, 2, -1, -2]),
        ("charlie", 3, 8000, 1, [7]),
        ("..", 0, 16000, 1, [1, 2, 3]),
        ("delta", -1_800_000_000.5, 11025, 1, [100]),
        ("delta", 5, None, 1, [1]),
        ("delta", 5, 8000, 0, [1]),
        ("delta", 6, 8000, None, [1]),
        ("delta", 7, 8000, 2, [1, 2, 3]),
        ("delta", 8, 8000, 1, [1, None]),
        ("delta", 9, 8000, 1, [math.inf]),
        ("delta", 11, 8000, 1, []),
        ("delta", 12, 8000, 1, None),
    ]
    rows = [
        (n, station, at(t), at(t + n % 4 * 2.5), *audio_fields)
        for n, (station, t, *audio_fields) in enumerate(chunks)
    ]
    return rows + rows[::4]


def _make_audio_listing(rng):
    rows = [
        (make_recording_path(station, int(start)), int(size), at(int(start) + 60))
        for station in ("alfa", "alfa2", "bravo", "delta")
        for start, size in zip(
            rng.choice(np.arange(0, 4000, 20), 25), rng.integers(0, 2_500_000, 25)
        )
    ]
    rows += [
        (make_recording_path("delta", 77_400 + start), 10**7, T0)
        for start in (-100, -43, -20, 37, 400_000)
    ]
    rows += [
        (rows[0][0], None, rows[0][2]),
        (rows[1][0], 44, at(10**6)),
        (rows[2][0], None, at(10**6)),
        *rows[:9],
    ]
    edge_case_paths = [
        "alfa/alfa_0024-01-002_003-4-05-77_x.wav",
        "alfa/alfa_2024-01-01_00-00-60.wav",
        "alfa/alfa_2024-01-01_24-00-00.wav",
        "alfa/alfa_0-01-01_00-00-00.wav",
        "alfa/alfa_10000-01-01_00-00-00.wav",
        "alfa/alfa_hd_2024-01-01_00-00-00.wav",
        "alfa/alfa_2024-01-01_00-00-00 (2).wav",
        "alfa/alfa_2024-01-01_00-00-0٣.wav",
        "alfa/alfa_2024-01-01_00-00-00\n.wav",
        "alfa/_2024-01-01_00-00-00.wav",
        "alfa/wav/notes.txt",
        "alfa/alfa_2024-01-01_00-00-00.log",
        "wav",
        "",
    ]
    return rows + [(path, 90_000, T0) for path in edge_case_paths]


def _make_result_files(rng):
    def make_hit_file(prefix, station, start, hits, suffix=".csv", write_delay_s=0):
        text = "".join(
            f"{at(start)},{minute},{second},{score}\n" for minute, second, score in hits
        )
        return (
            make_recording_path(station, start, suffix, prefix),
            at(start + write_delay_s),
            text,
        )

    def make_background_hits(minutes):
        return [
            (minute, round(rng.uniform(0, 60), 2), round(rng.lognormal(5.3, 0.4)))
            for minute in minutes
        ]

    files = [
        make_hit_file("bank/csv", "alfa", start, make_background_hits(range(25)))
        for start in range(2000, 40_000, 1600)
    ]
    files += [
        make_hit_file("pooled", station, 400, make_background_hits(range(4)))
        for station in ("bravo", "bravo2")
    ]
    # Relay stations staggered by two seconds, with one play and one ad break that cross an hour boundary.
    for n, station in enumerate(["alfa5", "alfa4", "alfa3", "alfa2"]):
        for prefix, start in (
            ("bank/csv", 1680),
            ("cafe/csv", 1710),
            ("cafe/csv", 3_000_000),
        ):
            files.append(
                make_hit_file(
                    prefix,
                    station,
                    start,
                    [(minute, 2 * n, 900) for minute in range(4)],
                )
            )
    # A play that airs on only one relay station.
    files.append(make_hit_file("bank/csv", "alfa3", 2500, [(0, 5, 900)]))
    files += [
        make_hit_file("bank/csv", "alfa6", 1790 + n, [(0, n + 0.5, 400 + n)])
        for n in range(9)
    ]
    malformed_csv = "time,minute,second,score\r\nx, 1 ,\t59.81,4e2,more\r\n \t\r\nx,2.0,-0.5,+301\nx,1,3,400\nx,3,1,300\n"
    malformed_csv += "x,4,1,nan\nx,4,1,inf\nx,4,1,1e999\nx,4.5,1,1\nx,1e6,1,1\nx,4,1,5d\nx,4,1,0x10\nx,4,1\nx,-1,.5,700."
    return files + [
        (make_recording_path("alfa", 20, ".csv", "bank/csv"), at(30), malformed_csv),
        (make_recording_path("alfa", 2000, ".csv.bak", "bank/csv_old"), at(2001), None),
        (make_recording_path("alfa", 5200, "__mono.csv", "bank/csv"), at(5200), ""),
        make_hit_file(
            "bank/csv", "alfa", 6800, [(0, 1, 999)], "__early.csv", write_delay_s=-1
        ),
        make_hit_file("retired/csv", "alfa", 0, [(0, 1, 999)]),
        make_hit_file("bank/csv", "alfa", 0, [(0, 1, 999)], ".tok"),
        make_hit_file("bank/csv", "copy_of_alfa", 0, [(0, 1, 999)]),
        make_hit_file("../outside/", "charlie", 7, [(0, 1e-7, 1e21)]),
    ]


def _make_hit_reviews(rng, result_files):
    rows = []
    for path, _, text in result_files[:26]:
        for minute, line in enumerate(text.splitlines()):
            is_play = bool(float(line.split(",")[3]) + rng.normal(0, 40) > 280)
            rows.append((len(rows), path, minute, is_play, T0))
    conflicting_reviews = [
        (1000 + n, *row[1:3], [None, not row[3]][n % 2], at(n % 3 - 1))
        for n, row in enumerate(rows[:12])
    ]
    return [
        *rows,
        *rows[:5],
        *conflicting_reviews,
        (2000, rows[0][1], None, True, T0),
        (2001, "unknown.csv", 0, True, T0),
    ]


def _make_alerts(rng):
    # The most frequent message repeats in a continuous burst that spans midnight.
    bodies = [
        f"#bank heard @ {at(77_400 + int(second))}"
        for second in rng.integers(-400, 400, 60)
    ]
    bodies += [
        f"café @ noon 📻 @ {at(second)}" for second in (0, 0, 59, 60, 119, 121, 1800)
    ]
    bodies += [
        f" @ {T0}",
        f"two\nlines @ {T0}",
        f"#Bank heard @ {T0}",
        f"x @ {T0} ",
        f"x @ {T0}\n",
        "📻🎶🔔🎙",
        "ok",
        "",
    ]
    bodies += [
        f"x @ {time}"
        for time in (
            "2023-02-29 00:00:00",
            "2024-01-01 00:00:60",
            "0000-01-01 00:00:00",
        )
    ]
    queue = [(n, at(n), body) for n, body in enumerate([*bodies, None, None])]
    archive = [
        (3, T0, "differs"),
        (3, at(1), None),
        (-1, T0, bodies[9]),
        (900, T0, "b"),
        (900, T0, "ok"),
    ]
    return queue + queue[::7], archive + [(901, T0, "b"), (902, T0, None)]


def make_tune_frames(seed, length):
    """Return ``length`` feature frames in which each random feature vector is repeated for five frames."""
    return np.repeat(
        np.random.default_rng(seed).normal(0, np.linspace(12, 3, 13), (length, 13)),
        5,
        axis=0,
    )[:length]


def make_series_frames(seed, length, plays=()):
    """Return noisy frames around a random mean, with the frames of each (clip, position) in ``plays`` added."""
    rng = np.random.default_rng(seed)
    frames = rng.normal(0, 1.5, (length, 13)) + rng.normal(0, 10, 13)
    for clip, position in plays:
        frames[position : position + len(clip)] += clip[: length - position]
    return frames


def make_frame_rows(name, frames, start_idx=0):
    return [
        (name, start_idx + n, frame)
        for n, frame in enumerate(np.asarray(frames).tolist())
    ]


def _make_frames(rng):
    news = make_tune_frames(1, 110)
    sting = make_tune_frames(2, 20)
    unlisted = make_tune_frames(3, 90)
    invalid_features = [
        None,
        [],
        [1.0] * 12,
        *([1.0] * 12 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    signatures = [
        *make_frame_rows("news", news),
        *(row for row in make_frame_rows("sting", sting, 3) if row[1] != 9),
        *make_frame_rows("tone", np.full((6, 13), 0.1)),
        *(("broken", n, features) for n, features in enumerate(invalid_features)),
    ]
    frames = [
        *make_frame_rows(
            "alfa_1",
            make_series_frames(
                1, 900, [(news, 40), (sting, 200), (sting, 221), (unlisted, 400)]
            ),
        ),
        *make_frame_rows(
            "alfa_2",
            make_series_frames(2, 400, [(news, 95), (unlisted, 250), (sting, 385)]),
            5900,
        ),
        *(
            row
            for row in make_frame_rows(
                "bravo_1", make_series_frames(3, 200, [(news, 30)]), -150
            )
            if row[1] % 37
        ),
        *make_frame_rows("bravo_2", make_series_frames(4, 130, [(unlisted, 20)])),
        *(
            row
            for n in range(24)
            for row in make_frame_rows(
                "long", make_series_frames(n, 3), 2**31 - 12_000 + 6100 * n
            )
        ),
        *make_frame_rows("news", np.full((30, 13), 2.5)),
        *make_frame_rows("Alfa_single", make_series_frames(5, 1), 7),
        *(
            (name, 900 + n, features)
            for name in ("alfa_1", "useless")
            for n, features in enumerate(invalid_features)
        ),
    ]
    frames += frames[::9] + frames[50:51] * 300
    return [frames[n] for n in rng.permutation(len(frames))], signatures + signatures[
        ::10
    ]


def _make_events(rng):
    event_types = ["purchase"] * 70 + ["click"] * 1400 + ["Click"] * 3
    rows = [
        (n % 1000, at(int(rng.integers(500))), event_type, rng.exponential(60))
        for n, event_type in enumerate(event_types)
    ]
    invalid_rows = [
        (1, None, "click", 1.0),
        (2, T0, None, 1.0),
        *((3, T0, "click", v) for v in (None, math.nan, -math.inf)),
    ]
    return rows + rows[:4] + rows[100:101] * 150 + invalid_rows


def _make_embeddings(rng):
    vectors = (rng.normal(1000, [5, 3, 1, 0.5], (30, 4))).tolist() + rng.normal(
        0, 1, (31, 6)
    ).tolist()
    return list(
        enumerate(
            [*vectors, vectors[0], None, [], [1, 2, 3, None], [1, 2, 3, math.nan]]
        )
    )


def build_input_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = np.random.default_rng(0)
    result_files = _make_result_files(rng)
    alert_queue, alert_archive = _make_alerts(rng)
    feature_frames, signature_frames = _make_frames(rng)
    audio_files = _make_audio_files()
    listing_rows = [
        (path, len(content or b""), modified_at)
        for path, modified_at, content in audio_files
        if "mono" not in path
    ]
    return {
        "recorders": [
            ("alfa", 8000, 5, 3),
            ("bravo", None, 0, -1),
            ("charlie", 8000, 2, 4),
            ("unused", 8000, 9, 9),
        ],
        "stream_chunks": _make_stream_chunks(),
        "audio_listing": _make_audio_listing(rng) + listing_rows,
        "audio_files": audio_files,
        "signature_files": _make_signature_files(),
        "mission_docs": _make_mission_docs(),
        "result_files": result_files,
        "hit_reviews": _make_hit_reviews(rng, result_files),
        "alert_queue": alert_queue,
        "alert_archive": alert_archive,
        "feature_frames": feature_frames,
        "signature_frames": signature_frames,
        "events": _make_events(rng),
        "embeddings": _make_embeddings(rng),
    }
