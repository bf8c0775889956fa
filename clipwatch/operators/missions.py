"""Missions: persistent searches for one signature in the recordings under a path prefix."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import yaml
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clipwatch.errors import RowError
from clipwatch.kernels.wav import EQUAL_WEIGHTS
from clipwatch.operators.audio import decode_files
from clipwatch.operators.joins import Lookup, prefix_join, estimate_size_sql
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.operators.signatures import DEFAULT_CLIP_LENGTH
from clipwatch.session import checkpoint_with_metrics


class _SettingSpec(NamedTuple):
    key: str
    kind: str
    default: int | None = None


# Maps each output column to its YAML key under `mission`, its SQL type and, if optional, its default.
_SETTING_SPECS = {
    "mission": _SettingSpec("name", "STRING"),
    "signature_path": _SettingSpec("signature.file", "STRING"),
    "threshold": _SettingSpec("signature.score_thresh", "DOUBLE"),
    "input_prefix": _SettingSpec("input.path", "STRING"),
    "hour_offset": _SettingSpec("input.timeadj", "INT", 0),
    "result_prefix": _SettingSpec("result.path", "STRING"),
    "message": _SettingSpec("message.text", "STRING"),
    "clip_start": _SettingSpec("signature.sample_start", "INT", 0),
    "clip_length": _SettingSpec("signature.sample_ln", "INT", DEFAULT_CLIP_LENGTH),
}
MISSION_COLUMNS = list(_SETTING_SPECS)

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_URI_PATTERN = "^[a-zA-Z][a-zA-Z0-9+.-]*:/"
_INTEGER_PATTERN = r"[+-]?[0-9]{1,20}"
_SURROGATE_PATTERN = r"[\ud800-\udfff]"


def _parse_setting(mission_config: dict, spec: _SettingSpec) -> Any:
    value: Any = mission_config
    for key in spec.key.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if value in (None, "", [], {}):
        if spec.default is None:
            raise RowError(f"{spec.key} is missing")
        return spec.default
    text = str(value).strip() if isinstance(value, (str, int, float)) else ""
    if (
        spec.kind == "STRING"
        and isinstance(value, str)
        and not re.search(_SURROGATE_PATTERN, value)
    ):
        return value
    if (
        spec.kind == "INT"
        and re.fullmatch(_INTEGER_PATTERN, text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if (
        spec.kind == "DOUBLE"
        and re.fullmatch(DECIMAL_PATTERN, text)
        and math.isfinite(float(text))
    ):
        return float(text)
    raise RowError(f"{spec.key} is not a valid {spec.kind.lower()}")


def _parse_document(text: str | None) -> Iterator[ColumnBatch]:
    status = "unreadable"
    try:
        try:
            document = yaml.safe_load(text or "")
        except Exception as error:
            # Besides YAMLError, the loader raises built-in exceptions for invalid dates, tags and nesting.
            raise RowError(f"not YAML: {str(error)!a}") from error
        mission_config = document.get("mission") if isinstance(document, dict) else None
        if not isinstance(mission_config, dict):
            raise RowError("no mission mapping")
        status = "invalid"
        settings = {
            column: _parse_setting(mission_config, spec)
            for column, spec in _SETTING_SPECS.items()
        }
        if settings["clip_start"] < 0:
            raise RowError(f"{_SETTING_SPECS['clip_start'].key} is negative")
        yield {"status": "accepted", "reason": None, **settings}
    except RowError as row_error:
        yield {
            "status": status,
            "reason": str(row_error),
            **dict.fromkeys(_SETTING_SPECS),
        }


def parse_missions(documents: DataFrame) -> DataFrame:
    """Parse each YAML document into typed columns, with a ``status`` and, unless it is accepted, a ``reason``.

    The status is 'unreadable', 'invalid', 'superseded' (by a later valid document of the same name) or 'accepted'.
    """
    schema = ", ".join(
        [
            "status STRING",
            *(f"{name} {spec.kind}" for name, spec in _SETTING_SPECS.items()),
            "reason STRING",
        ]
    )
    parsed = map_rows(
        documents,
        _parse_document,
        schema,
        keep=["file_path", "modified_at"],
        inputs=["yaml_text"],
    )
    version_window = "PARTITION BY mission, nvl2(mission, NULL, file_path) ORDER BY modified_at DESC, file_path DESC"
    superseded_by = expr(f"nullif(first(file_path) OVER ({version_window}), file_path)")
    status_updates = {
        "status": expr("nvl2(successor, 'superseded', status)"),
        "reason": expr("coalesce('superseded by ' || successor, reason)"),
    }
    return (
        parsed.withColumn("successor", superseded_by)
        .withColumns(status_updates)
        .drop("modified_at", "successor")
    )


class Missions:
    """The accepted ``rows`` of ``parse_missions``, checkpointed and sized once for reuse across a job's joins."""

    def __init__(self, parsed: DataFrame):
        is_accepted = "status = 'accepted'"
        self.documents, self._measures = checkpoint_with_metrics(
            parsed,
            n_bytes=estimate_size_sql(MISSION_COLUMNS),
            input_prefix=f"collect_set(if({is_accepted}, input_prefix, NULL))",
            result_prefix=f"collect_set(if({is_accepted}, result_prefix, NULL))",
            names_uris=f"any(signature_path RLIKE '{_URI_PATTERN}')",
        )
        self.rows = self.documents.filter(is_accepted).select(*MISSION_COLUMNS)
        self.input_prefixes, self.result_prefixes = (
            self._measures["input_prefix"],
            self._measures["result_prefix"],
        )
        self._lookup = Lookup(self.rows, self._measures["n_bytes"])

    @classmethod
    def from_documents(cls, documents: DataFrame) -> Missions:
        return cls(parse_missions(documents))

    def clip_uris(self) -> DataFrame | None:
        """Return the distinct ``file_path`` of clips referenced by full URI, or None if there are none."""
        paths = self.rows.selectExpr("signature_path AS file_path")
        return (
            paths.filter(col("file_path").rlike(_URI_PATTERN)).distinct()
            if self._measures["names_uris"]
            else None
        )

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given mission columns to ``df`` by joining on ``mission``."""
        return self._lookup.select("mission", *columns).join(df, ["mission"])

    def watching(self, files: DataFrame, *columns: str) -> DataFrame:
        """Join each file to the missions whose input prefix matches its ``file_path``."""
        return self._by_prefix(files, "input_prefix", columns)

    def owning(self, files: DataFrame, *columns: str) -> DataFrame:
        """Join each file to the missions whose result prefix matches its ``file_path``."""
        return self._by_prefix(files, "result_prefix", columns)

    def naming(self, signature_files: DataFrame, *columns: str) -> DataFrame:
        """Join each signature file to the missions that reference it, renaming ``file_path`` to ``signature_path``."""
        files = signature_files.withColumnRenamed("file_path", "signature_path")
        lookup = self._lookup.select("mission", "signature_path", *columns)
        return lookup.join(files, ["signature_path"], hot_keys=False)

    def decode_signatures(
        self, signature_files: DataFrame, downmix: tuple[float, float] = EQUAL_WEIGHTS
    ) -> DataFrame:
        """Decode each mission's signature file, if present, and include its ``clip_start`` and ``clip_length``."""
        clip_columns = ["clip_start", "clip_length"]
        return decode_files(
            self.naming(signature_files, *clip_columns),
            ["mission", *clip_columns],
            downmix,
        )

    def _by_prefix(
        self, files: DataFrame, prefix_column: str, columns: tuple[str, ...]
    ) -> DataFrame:
        lookup = self._lookup.select(
            *dict.fromkeys(["mission", prefix_column, *columns])
        )
        joined = prefix_join(
            files,
            "file_path",
            lookup,
            prefix_column,
            sorted(set(map(len, self._measures[prefix_column]))),
        )
        return joined.select("mission", *files.columns, *columns)
