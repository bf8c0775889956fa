"""Reference implementations of the jobs that process file names, mission documents, result files and messages."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta
from functools import cached_property
from itertools import combinations, pairwise
from statistics import fmean, pstdev

import yaml

from tests.plain.tables import (
    EPOCH,
    SECOND,
    Row,
    Tables,
    sessionize,
    group_by,
    round_half_up,
    format_timestamp,
)

MISSION_FIELDS = {
    "name": ("name", str, None),
    "signature_path": ("signature.file", str, None),
    "threshold": ("signature.score_thresh", float, None),
    "input_prefix": ("input.path", str, None),
    "hour_offset": ("input.timeadj", int, 0),
    "result_prefix": ("result.path", str, None),
    "message": ("message.text", str, None),
    "clip_start": ("signature.sample_start", int, 0),
    "clip_length": ("signature.sample_ln", int, 8000),
}


def parse_name(path):
    """Parse (station, start time) from a file name. Return None if the name is malformed."""
    parts = path.split("/")[-1].split(".")[0].split("_")
    timestamp_parts = [part.split("-") for part in parts[1:3]]
    digits_only = all(
        number.isascii() and number.isdigit()
        for part in timestamp_parts
        for number in part
    )
    if (
        len(timestamp_parts) < 2
        or min(map(len, timestamp_parts)) < 3
        or not digits_only
    ):
        return None
    try:
        return parts[0], datetime(
            *map(int, timestamp_parts[0][:3] + timestamp_parts[1][:3])
        )
    except (ValueError, OverflowError):
        return None


def parse_mission(yaml_text):
    try:
        mission = yaml.safe_load(yaml_text)["mission"]
        mission.keys()
    except (yaml.YAMLError, AttributeError, KeyError, TypeError, ValueError):
        return "unreadable", None
    values = {}
    for field, (key, field_type, default) in MISSION_FIELDS.items():
        value = mission
        for part in key.split("."):
            value = value.get(part) if isinstance(value, dict) else None
        value = default if value is None or value == "" else value
        allowed_types = {str: (str,), int: (str, int), float: (str, int, float)}[
            field_type
        ]
        try:
            values[field] = field_type(value) if type(value) in allowed_types else None
        except ValueError:
            values[field] = None
    if (
        None in values.values()
        or not math.isfinite(values["threshold"])
        or values["clip_start"] < 0
    ):
        return "invalid", None
    return "accepted", Row(**values)


def parse_hit(line):
    fields = [field.strip(" \t\r") for field in line.split(",")[1:4]]
    if len(fields) < 3 or any(set(field) - set("0123456789+-.eE") for field in fields):
        return None
    try:
        minute, second, score = map(float, fields)
    except ValueError:
        return None
    if (
        abs(minute) < 1e6
        and abs(second) < 1e6
        and minute.is_integer()
        and math.isfinite(score)
    ):
        return int(minute), second, score
    return None


def parse_alert(body):
    match = re.fullmatch(
        r"(.*) @ (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)", body or "", re.DOTALL | re.ASCII
    )
    try:
        return match and (match[1], datetime(*map(int, re.findall(r"\d+", match[2]))))
    except ValueError:
        return None


def result_path(mission, path):
    return mission.result_prefix + "/" + path.split("/")[-1].replace(".wav", ".csv")


def alert_fields(mission, recorded_at, minute, second, score):
    aired_at = recorded_at + timedelta(minutes=minute, seconds=round_half_up(second))
    hit_time = aired_at + timedelta(hours=mission.hour_offset)
    return (
        aired_at,
        hit_time,
        f"{mission.message} @ {hit_time}" if score > mission.threshold else None,
    )


class StoreJobs(Tables):
    @cached_property
    def documents(self):
        parsed, seen_names = [], set()
        for doc in sorted(
            self.table("mission_docs"),
            key=lambda doc: (doc.modified_at, doc.file_path),
            reverse=True,
        ):
            status, mission = parse_mission(doc.yaml_text)
            if mission:
                status = "superseded" if mission.name in seen_names else status
                seen_names.add(mission.name)
            parsed.append((doc.file_path, status, mission))
        return parsed

    @cached_property
    def missions(self):
        return {
            mission.name: mission
            for _, status, mission in self.documents
            if status == "accepted"
        }

    def load_missions(self):
        return [
            (path, status, *(vars(m).values() if m else [None] * 9))
            for path, status, m in self.documents
        ]

    def watchers(self, path):
        return [
            m
            for m in self.missions.values()
            if path.startswith(m.input_prefix) and "wav" in path
        ]

    def owners(self, path):
        return [m for m in self.missions.values() if path.startswith(m.result_prefix)]

    def recorder(self, station):
        config = next(
            (vars(row) for row in self.table("recorders") if row.station == station), {}
        )
        defaults = {"sample_rate": 16000, "segment_s": 57, "slide_s": 55}
        return [
            config[name] if (config.get(name) or 0) > 0 else default
            for name, default in defaults.items()
        ]

    @cached_property
    def catalog(self):
        notices = group_by(
            [n for n in self.table("audio_listing") if "wav" in n.file_path],
            lambda n: n.file_path,
        )
        latest_notices = [
            max(
                group,
                key=lambda n: (
                    n.modified_at,
                    n.size_bytes is not None,
                    n.size_bytes or 0,
                ),
            )
            for group in notices.values()
        ]
        return [
            Row(**vars(notice), name=parse_name(notice.file_path))
            for notice in latest_notices
        ]

    def scan_recordings(self):
        return [
            (f.file_path, f.size_bytes, *(f.name or [None] * 2)) for f in self.catalog
        ]

    def catalog_recordings(self):
        def build_name_fields(station, start):
            return station, start, f"{station}/{station}_{format_timestamp(start)}.wav"

        return [
            (
                f.file_path,
                f.size_bytes,
                f.modified_at,
                *(build_name_fields(*f.name) if f.name else [None] * 3),
            )
            for f in self.catalog
        ]

    @cached_property
    def routed(self):
        return [
            (mission, file)
            for file in self.catalog
            for mission in self.watchers(file.file_path)
        ]

    def route_missions(self):
        return [
            (m.name, f.file_path, m.signature_path, result_path(m, f.file_path))
            for m, f in self.routed
        ]

    @cached_property
    def results(self):
        files = [
            Row(**vars(file), name=parse_name(file.file_path))
            for file in self.table("result_files")
        ]
        return [
            file
            for file in files
            if file.name and "csv" in file.file_path.split("/")[-1]
        ]

    @cached_property
    def processed(self):
        """Map (mission, station, start) to its result files, sorted by ascending modification time."""
        sorted_files = sorted(
            self.results, key=lambda file: (file.modified_at, file.file_path)
        )
        pairs = [
            ((m.name, *file.name), file)
            for file in sorted_files
            for m in self.owners(file.file_path)
        ]
        return {
            key: [file for _, file in group]
            for key, group in group_by(pairs, lambda pair: pair[0]).items()
        }

    def processed_recordings(self):
        return [
            (*key, len(files), files[-1].file_path, files[-1].modified_at)
            for key, files in self.processed.items()
        ]

    def pending_recordings(self):
        processed_starts = {(mission, start) for mission, _, start in self.processed}
        return [
            (
                m.name,
                f.file_path,
                *f.name,
                f.size_bytes,
                (m.name, f.name[1]) in processed_starts,
            )
            for m, f in self.routed
            if f.name and (m.name, *f.name) not in self.processed
        ]

    def mission_backlog(self):
        pending_by_mission = group_by(self.pending_recordings(), lambda row: row[0])
        rows = []
        for name in self.missions:
            files, pending = [
                f for m, f in self.routed if m.name == name
            ], pending_by_mission[name]
            n_invalid = sum(not file.name for file in files)
            n_bytes = sum(row[4] or 0 for row in pending)
            oldest = min((row[3] for row in pending), default=None)
            rows.append(
                (
                    name,
                    len(files),
                    n_invalid,
                    len(files) - n_invalid - len(pending),
                    len(pending),
                    n_bytes,
                    oldest,
                )
            )
        return rows

    def stale_results(self):
        signature_mtimes = {
            file.file_path: file.modified_at for file in self.table("signature_files")
        }
        audio_files = group_by(self.catalog, lambda file: file.name)
        rows = []
        for (name, *key), files in self.processed.items():
            mission = self.missions[name]
            signature_mtime = signature_mtimes.get(mission.signature_path)
            if signature_mtime and files[-1].modified_at < signature_mtime:
                paths = [
                    f.file_path
                    for f in audio_files[tuple(key)]
                    if f.file_path.startswith(mission.input_prefix)
                ]
                latest_result = (files[-1].file_path, files[-1].modified_at)
                rows.append(
                    (
                        name,
                        *key,
                        *latest_result,
                        signature_mtime,
                        min(paths, default=None),
                    )
                )
        return rows

    def plan_audio_retention(self):
        pending = Counter(row[1] for row in self.pending_recordings())
        stale = Counter(row[-1] for row in self.stale_results())
        alerts = Counter(r[:3] for r in self.enqueue_alerts())
        rows = []
        for file, missions in (
            (file, self.watchers(file.file_path)) for file in self.catalog
        ):
            n_alerts = sum(alerts[(m.name, *(file.name or ()))] for m in missions)
            retention_holds = (pending[file.file_path], stale[file.file_path], n_alerts)
            start = file.name and file.name[1]
            is_deletable = bool(file.name) and not any(retention_holds)
            rows.append(
                (
                    file.file_path,
                    file.size_bytes,
                    start,
                    len(missions),
                    *retention_holds,
                    is_deletable,
                )
            )
        return rows

    def orphan_results(self):
        recording_keys = {file.name for file in self.catalog}
        rows = []
        for file in self.table("result_files"):
            reasons = {
                "not_result": "csv" not in file.file_path.split("/")[-1],
                "bad_name": not parse_name(file.file_path),
                "no_mission": not self.owners(file.file_path),
                "no_recording": parse_name(file.file_path) not in recording_keys,
            }
            rows += [
                (file.file_path, reason, file.modified_at)
                for reason, applies in reasons.items()
                if applies
            ][:1]
        return rows

    def monitored_reach(self):
        files_by_period = group_by(
            self.results, lambda file: file.name[1].isoformat()[:7]
        )
        files_by_period |= {"all": self.results} if self.results else {}
        return {
            period: (
                len(files),
                len({file.name for file in files}),
                len({(file.name[0], file.name[1].isoformat()[:13]) for file in files}),
            )
            for period, files in files_by_period.items()
        }

    @cached_property
    def covered_seconds(self):
        """Map each station to the ranges of epoch seconds covered by its recordings, one range per recording."""
        coverage = {}
        valid_files = [file for file in self.catalog if file.name and file.size_bytes]
        for station, files in group_by(valid_files, lambda file: file.name[0]).items():
            rate, segment_s, _ = self.recorder(station)
            spans = [
                (
                    (f.name[1] - EPOCH) // SECOND,
                    min((f.size_bytes - 44) // (2 * rate), segment_s),
                )
                for f in files
            ]
            coverage[station] = [
                range(start, start + duration) for start, duration in spans
            ]
        return coverage

    def recording_gaps(self):
        return [
            (
                station,
                EPOCH + (prev_second + 1) * SECOND,
                EPOCH + next_second * SECOND,
                next_second - prev_second - 1,
            )
            for station, spans in self.covered_seconds.items()
            for prev_second, next_second in pairwise(sorted(set().union(*spans)))
            if next_second > prev_second + 1
        ]

    def station_daily_coverage(self):
        rows = []
        for station, spans in self.covered_seconds.items():
            coverage_counts = Counter(second for span in spans for second in span)
            n_recordings = Counter(
                day for span in spans for day in {second // 86400 for second in span}
            )
            for day, seconds in group_by(
                coverage_counts, lambda second: second // 86400
            ).items():
                overlap_s = sum(coverage_counts[second] > 1 for second in seconds)
                rows.append(
                    (
                        station,
                        EPOCH.date() + timedelta(days=day),
                        n_recordings[day],
                        len(seconds),
                        overlap_s,
                    )
                )
        return rows

    @staticmethod
    def lines(file):
        numbered_lines = enumerate((file.csv_text or "").split("\n"), start=1)
        return [
            (line_no, parse_hit(line))
            for line_no, line in numbered_lines
            if line.strip(" \t\r")
        ]

    def read_hit_files(self):
        return [
            (file.file_path, line_no, *file.name, bool(hit), *(hit or [None] * 3))
            for file in self.results
            for line_no, hit in self.lines(file)
        ]

    @cached_property
    def history(self):
        hits = []
        for (mission, station, start), files in self.processed.items():
            valid_hits = [hit for _, hit in self.lines(files[-1]) if hit]
            for minute_hits in group_by(valid_hits, lambda hit: hit[0]).values():
                minute, second, score = max(minute_hits, key=lambda hit: hit[2])
                key_fields = {
                    "mission": mission,
                    "station": station,
                    "recorded_at": start,
                }
                hits.append(
                    Row(
                        **key_fields,
                        minute=minute,
                        second=second,
                        score=score,
                        result_path=files[-1].file_path,
                    )
                )
        return hits

    def merge_hit_history(self):
        return [tuple(vars(hit).values()) for hit in self.history]

    def export_hit_files(self):
        hits_by_file = group_by(
            self.history,
            lambda hit: (
                hit.mission,
                f"{hit.station}_{format_timestamp(hit.recorded_at)}.csv",
            ),
        )
        return [
            (*file_key, line_no, hit.recorded_at, hit.minute, hit.second, hit.score)
            for file_key, hits in hits_by_file.items()
            for line_no, hit in enumerate(
                sorted(hits, key=lambda hit: (-hit.score, hit.minute))[:20], start=1
            )
        ]

    def stream_top_hits(self):
        lines = [
            (m.name, -hit[2], file.file_path, line_no, *file.name)
            for file in self.results
            for m in self.owners(file.file_path)
            for line_no, hit in self.lines(file)
            if hit
        ]
        return [
            (mission, rank, *line[2:], -line[1])
            for mission, group in group_by(sorted(lines), lambda line: line[0]).items()
            for rank, line in enumerate(group[:20], start=1)
        ]

    @cached_property
    def alerts(self):
        alerts = []
        for hit in self.history:
            mission = self.missions[hit.mission]
            aired_at, hit_time, body = alert_fields(
                mission, hit.recorded_at, hit.minute, hit.second, hit.score
            )
            if body:
                alerts.append(
                    Row(**vars(hit), aired_at=aired_at, hit_time=hit_time, body=body)
                )
        return sorted(alerts, key=lambda alert: alert.aired_at)

    def enqueue_alerts(self):
        return [
            (
                a.mission,
                a.station,
                a.recorded_at,
                a.minute,
                a.score,
                a.aired_at,
                a.hit_time,
                a.body,
            )
            for a in self.alerts
        ]

    @cached_property
    def plays(self):
        plays = [
            Row(
                mission=mission,
                station=station,
                aired_at=session[0].aired_at,
                hit_time=session[0].hit_time,
                score=max(alert.score for alert in session),
                n_alerts=len(session),
                n_recordings=len({alert.recorded_at for alert in session}),
            )
            for (mission, station), alerts in group_by(
                self.alerts, lambda a: (a.mission, a.station)
            ).items()
            for session in sessionize(
                alerts, lambda a, b: b.aired_at - a.aired_at <= 2 * SECOND
            )
        ]
        return sorted(plays, key=lambda play: (play.aired_at, play.mission))

    def distinct_plays(self):
        return [tuple(vars(play).values()) for play in self.plays]

    def daily_play_report(self):
        return [
            (
                *key,
                len(plays),
                plays[0].hit_time,
                plays[-1].hit_time,
                fmean(play.score for play in plays),
                min(
                    ((b.hit_time - a.hit_time) // SECOND for a, b in pairwise(plays)),
                    default=None,
                ),
            )
            for key, plays in group_by(
                self.plays, lambda p: (p.mission, p.station, p.hit_time.date())
            ).items()
        ]

    def weekly_slot_rollup(self):
        slots = [
            (
                (
                    level,
                    *[p.mission, p.hit_time.isoweekday(), p.hit_time.hour][:level],
                    *[None] * (3 - level),
                ),
                p.station,
            )
            for p in self.plays
            for level in range(4)
        ]
        return [
            (*slot, len(group), len(set(group)))
            for slot, group in group_by(slots, lambda pair: pair[0]).items()
        ]

    def share_of_voice(self):
        play_counts = Counter(
            (p.station, p.aired_at.date().replace(day=1), p.mission) for p in self.plays
        )
        rows = []
        keys_by_station_month = group_by(play_counts, lambda key: key[:2])
        for (station, month, mission), n in play_counts.items():
            counts = [play_counts[key] for key in keys_by_station_month[station, month]]
            n_prev = play_counts[
                station, (month - timedelta(days=1)).replace(day=1), mission
            ]
            rows.append(
                (
                    station,
                    month,
                    mission,
                    n,
                    n / sum(counts),
                    1 + sum(c > n for c in counts),
                    n - n_prev,
                )
            )
        return rows

    def advert_breaks(self):
        return [
            (
                station,
                play.aired_at,
                play.mission,
                session[0].aired_at,
                i + 1,
                len(session),
                session[i - 1].mission if i else None,
            )
            for station, plays in group_by(
                self.plays, lambda play: play.station
            ).items()
            for session in sessionize(
                plays, lambda a, b: b.aired_at - a.aired_at <= 60 * SECOND
            )
            for i, play in enumerate(session)
        ]

    def simulcast_pairs(self):
        play_counts = Counter(play.station for play in self.plays)
        shared_plays = [
            (*sorted([a.station, b.station]), mission)
            for mission, plays in group_by(
                self.plays, lambda play: play.mission
            ).items()
            for a, b in combinations(plays, 2)
            if a.station != b.station and abs(a.aired_at - b.aired_at) <= 2 * SECOND
        ]
        pairs = group_by(shared_plays, lambda row: row[:2])
        return [
            (a, b, len(rows), len(set(rows)), play_counts[a], play_counts[b])
            for (a, b), rows in pairs.items()
        ]

    def simulcast_groups(self):
        groups = {play.station: {play.station} for play in self.plays}
        for a, b, n_shared, _, n_plays_a, n_plays_b in self.simulcast_pairs():
            if n_shared >= 3 and 5 * n_shared >= min(n_plays_a, n_plays_b):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
        return [(station, min(group), len(group)) for station, group in groups.items()]

    def airings(self):
        groups = {station: tuple(group) for station, *group in self.simulcast_groups()}
        return [
            (*key, session[0].aired_at, {play.station for play in session})
            for key, plays in group_by(
                self.plays, lambda play: (play.mission, *groups[play.station])
            ).items()
            for session in sessionize(
                plays, lambda a, b: b.aired_at - a.aired_at <= 2 * SECOND
            )
        ]

    def network_plays(self):
        return [(*airing, len(stations)) for *airing, stations in self.airings()]

    def explain_missed_plays(self):
        members_by_group = group_by(self.simulcast_groups(), lambda row: row[1])
        hits = group_by(self.history, lambda hit: (hit.mission, hit.station))
        files = group_by(
            [file for file in self.catalog if file.name and file.size_bytes],
            lambda file: file.name[0],
        )

        def classify_miss(mission, station, aired_at):
            rate, segment_s, _ = self.recorder(station)
            weak_hits = (
                hit
                for hit in hits.get((mission.name, station), [])
                if hit.score <= mission.threshold
            )
            timed_scores = (
                (
                    alert_fields(mission, h.recorded_at, h.minute, h.second, h.score)[
                        0
                    ],
                    h.score,
                )
                for h in weak_hits
            )
            nearby_scores = [
                score
                for timestamp, score in timed_scores
                if abs(timestamp - aired_at) <= 2 * SECOND
            ]
            durations = (
                (f, min((f.size_bytes - 44) // (2 * rate), segment_s))
                for f in files.get(station, [])
            )
            covering_files = [
                f
                for f, duration in durations
                if 0 <= (aired_at - f.name[1]) // SECOND < duration
            ]
            routed_files = [
                file
                for file in covering_files
                if file.file_path.startswith(mission.input_prefix)
            ]
            reasons = {
                "below_threshold": nearby_scores,
                "not_recorded": not covering_files,
                "not_watched": not routed_files,
                "not_scored": any(
                    (mission.name, *file.name) not in self.processed
                    for file in routed_files
                ),
                "not_heard": True,
            }
            return (
                next(filter(reasons.get, reasons)),
                len(covering_files),
                max(nearby_scores, default=None),
            )

        return [
            (
                mission,
                group,
                aired_at,
                station,
                *classify_miss(self.missions[mission], station, aired_at),
            )
            for mission, group, _, aired_at, matched_stations in self.airings()
            for station, *_ in members_by_group[group]
            if station not in matched_stations
        ]

    @cached_property
    def hits_by_mission(self):
        return dict(group_by(self.history, lambda hit: hit.mission))

    def threshold_sweep(self):
        rows = []
        for name, mission in self.missions.items():
            for percent in range(50, 151, 10):
                cutoff = mission.threshold * percent / 100
                matches = [
                    (h.station, h.recorded_at)
                    for h in self.hits_by_mission.get(name, [])
                    if h.score > cutoff
                ]
                rows.append((name, percent, cutoff, len(matches), len(set(matches))))
        return rows

    def background_thresholds(self):
        rows = []
        for mission, hits in self.hits_by_mission.items():
            scores, clipped, n_rounds = None, [hit.score for hit in hits], -1
            while clipped != scores:
                scores, n_rounds = clipped, n_rounds + 1
                mean, stddev = fmean(scores), pstdev(scores)
                clipped = [
                    score for score in scores if score - (mean + 3 * stddev) <= 1e-6
                ]
            rows.append(
                (
                    mission,
                    len(hits),
                    n_rounds,
                    len(scores),
                    mean,
                    stddev,
                    mean + 5 * stddev,
                )
            )
        return rows

    @cached_property
    def deciding_reviews(self):
        reviews = sorted(
            self.table("hit_reviews"),
            key=lambda review: (review.reviewed_at, review.review_id),
        )
        return {
            (review.result_path, review.minute_bin): review
            for review in reviews
            if review.is_play is not None
        }

    @cached_property
    def judged(self):
        """Map each mission to the (score, is_play) pairs of its labelled hits."""
        labelled_hits = {}
        for hit in self.history:
            if review := self.deciding_reviews.get((hit.result_path, hit.minute)):
                labelled_hits.setdefault(hit.mission, []).append(
                    (hit.score, review.is_play)
                )
        return labelled_hits

    def evaluate_thresholds(self):
        rows = []
        for mission, hits in self.judged.items():
            threshold = self.missions[mission].threshold
            counts = Counter((score > threshold, is_play) for score, is_play in hits)
            tp, fp, fn, tn = (
                counts[is_alert, is_play]
                for is_alert in (True, False)
                for is_play in (True, False)
            )
            precision_recall = [
                tp / total if total else None for total in (tp + fp, tp + fn)
            ]
            rows.append((mission, threshold, tp, fp, fn, tn, *precision_recall))
        return rows

    def calibrate_thresholds(self):
        rows = []
        for mission, hits in self.judged.items():
            n_plays = sum(is_play for _, is_play in hits)
            candidates = []
            for cutoff, _ in hits if n_plays else []:
                alert_labels = [is_play for score, is_play in hits if score >= cutoff]
                tp = sum(alert_labels)
                fp = len(alert_labels) - sum(alert_labels)
                candidates.append(
                    (
                        2 * tp / (2 * tp + fp + n_plays - tp),
                        cutoff,
                        tp,
                        fp,
                        n_plays - tp,
                    )
                )
            if candidates:
                f1, cutoff, *counts = max(candidates)
                lower_scores = [score for score, _ in hits if score < cutoff]
                rows.append(
                    (
                        mission,
                        len(hits),
                        (
                            (cutoff + max(lower_scores)) / 2
                            if lower_scores
                            else cutoff - 1
                        ),
                        f1,
                        *counts,
                    )
                )
        return rows

    @cached_property
    def queued(self):
        return {message.message_id: message for message in self.table("alert_queue")}

    def publish_alerts(self):
        archived_ids = {message.message_id for message in self.table("alert_archive")}
        pending = [
            message
            for message in self.queued.values()
            if message.message_id not in archived_ids
        ]
        return [
            (
                m.message_id,
                m.sent_at,
                m.message_body,
                m.message_body and m.message_body[:-3],
            )
            for m in pending
        ]

    def alert_delivery_audit(self):
        deliveries = Counter(
            message.message_id for message in self.table("alert_queue")
        )
        archive = group_by(self.table("alert_archive"), lambda m: m.message_id)
        first_id_by_body = {}
        rows = []
        for message_id in sorted({*deliveries, *archive}):
            times = {message.archived_at for message in archive[message_id]}
            messages = (
                [self.queued[message_id]]
                if message_id in self.queued
                else archive[message_id]
            )
            body = min(
                (m.message_body for m in messages if m.message_body is not None),
                default=None,
            )
            status = (
                "archived"
                if message_id not in self.queued
                else "undeleted" if times else "waiting"
            )
            rows.append(
                (
                    message_id,
                    status,
                    deliveries[message_id],
                    len(times),
                    min(times, default=None),
                    first_id_by_body.get(body),
                )
            )
            if body is not None:
                first_id_by_body.setdefault(body, message_id)
        return rows

    @cached_property
    def well_formed(self):
        """Return sorted (message, hit time, message ID) tuples for the queued alerts that can be parsed."""
        return sorted(
            (*alert, message_id)
            for message_id, m in self.queued.items()
            if (alert := parse_alert(m.message_body))
        )

    def stream_hourly_alerts(self):
        windows = group_by(
            self.well_formed,
            lambda alert: (alert[0], alert[1].replace(minute=0, second=0)),
        )
        return [
            (*key, len(alerts), len({alert[1] for alert in alerts}))
            for key, alerts in windows.items()
        ]

    def stream_alert_cooldown(self):
        emitted = []
        for message, hit_time, message_id in self.well_formed:
            if (
                emitted
                and emitted[-1][1] == message
                and hit_time - emitted[-1][2] < 60 * SECOND
            ):
                emitted[-1][3] += 1
            else:
                emitted.append([message_id, message, hit_time, 0])
        return [tuple(alert) for alert in emitted]

    def stream_scoring_latency(self):
        notices = [
            notice
            for notice in self.table("audio_listing")
            if "wav" in notice.file_path
        ]
        uploads = group_by(notices, lambda notice: parse_name(notice.file_path))
        results = group_by(self.results, lambda file: file.name)
        rows = []
        for key in filter(None, uploads):
            uploaded_at = min(notice.modified_at for notice in uploads[key])
            scored_at = min((file.modified_at for file in results[key]), default=None)
            rows.append(
                (
                    *key,
                    uploaded_at,
                    len(results[key]),
                    scored_at,
                    scored_at and (scored_at - uploaded_at).total_seconds(),
                )
            )
        return rows

    def stream_feed_sessions(self):
        chunks_by_id = {chunk.chunk_id: chunk for chunk in self.table("stream_chunks")}
        chunks = sorted(
            chunks_by_id.values(), key=lambda chunk: (chunk.station, chunk.chunk_ts)
        )
        rows = []
        for session in sessionize(
            chunks,
            lambda a, b: a.station == b.station and b.chunk_ts - a.chunk_ts <= SECOND,
        ):
            delays = [
                (chunk.received_at - chunk.chunk_ts).total_seconds()
                for chunk in session
            ]
            n_late = sum(delay > 5 for delay in delays)
            rows.append(
                (
                    session[0].station,
                    session[0].chunk_ts,
                    session[-1].chunk_ts,
                    len(session),
                    n_late,
                    max(delays),
                )
            )
        return rows
