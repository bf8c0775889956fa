"""A loader that reads input tables as lists of rows, and shared helpers for the reference implementations."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)
SECOND = timedelta(seconds=1)


class Tables:
    def __init__(self, folder):
        self._folder, self._tables = folder, {}

    def table(self, name):
        if name not in self._tables:
            self._tables[name] = [
                Row(**row)
                for row in pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()
            ]
        return self._tables[name]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def sessionize(items, is_same_session):
    """Group sorted items into sessions, starting a new one when ``is_same_session(previous, item)`` is false."""
    sessions = []
    for item in items:
        if sessions and is_same_session(sessions[-1][-1], item):
            sessions[-1].append(item)
        else:
            sessions.append([item])
    return sessions


def round_half_up(value):
    return int(Decimal(value).to_integral_value(ROUND_HALF_UP))


def format_timestamp(timestamp):
    return timestamp.isoformat("_").replace(":", "-")
