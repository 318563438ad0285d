"""Settings for the daily job, defined in code or loaded from a YAML or JSON file."""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any

from edgetally.functions.requests import DEFAULT_RULES, RequestRules
from edgetally.sources.rollup_table import DEFAULT_LAYOUT, TableLayout

try:
    import yaml
except ImportError:
    yaml = None

SETTINGS_ENV_VAR = "PIPELINE_CONFIG"
DEFAULT_APP_NAME = "edgetally"

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")
_LOCAL_SCHEME = re.compile(r"^file:(//)?")
_BOOLEAN_STRINGS = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}


class SettingsError(ValueError):
    """The settings cannot be read, or a run with them would make no sense."""


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a run of the daily job.

    If ``dimension_path`` is unset, region tiers and names are null. If ``record_path`` is unset, no
    health record is written. ``app_name`` and ``shuffle_partitions`` apply only to a SparkSession
    created by the CLI.
    """

    input_path: str
    output_path: str
    dimension_path: str | None = None
    record_path: str | None = None
    input_format: str = "json"
    layout: TableLayout = DEFAULT_LAYOUT
    rules: RequestRules = DEFAULT_RULES
    app_name: str = DEFAULT_APP_NAME
    shuffle_partitions: int | None = None

    def __post_init__(self) -> None:
        _require_path("input", self.input_path)
        _require_path("output", self.output_path)
        if self.record_path is not None:
            _require_path("health record", self.record_path)
        for path in (self.input_path, self.dimension_path, self.record_path):
            if path and _normalize_folder_path(path).startswith(
                _normalize_folder_path(self.output_path)
            ):
                raise SettingsError(
                    f"{path} lies inside the output path, where a run would overwrite it"
                )


def paths_overlap(first_path: str, second_path: str) -> bool:
    """Return whether two paths are the same directory or one contains the other."""
    shorter, longer = sorted(
        map(_normalize_folder_path, (first_path, second_path)), key=len
    )
    return longer.startswith(shorter)


def load_settings(
    path: str | os.PathLike | None = None, environ: Mapping[str, str] = os.environ
) -> JobSettings:
    """Load settings from ``path``, falling back to the path in ``SETTINGS_ENV_VAR``, then the packaged file.

    ``${NAME}`` placeholders in values are resolved from the environment. Omitted keys use the
    defaults listed in ``default_settings.yaml``.
    """
    reader = _SettingsReader(
        _read_document(path or environ.get(SETTINGS_ENV_VAR)), environ
    )
    try:
        return _parse_settings(reader)
    except ValueError as error:
        raise SettingsError(str(error)) from error


def load_rules(
    path: str | os.PathLike | None = None, environ: Mapping[str, str] = os.environ
) -> RequestRules:
    """Load only the cache-hit and error rules from the settings file. Its paths may be unset or unresolved."""
    reader = _SettingsReader(
        _read_document(path or environ.get(SETTINGS_ENV_VAR)), environ
    )
    try:
        return _parse_rules(reader)
    except ValueError as error:
        raise SettingsError(str(error)) from error


@dataclass(frozen=True)
class _SettingsReader:
    """Reads values from a settings document as strings, substituting environment variables."""

    document: Mapping[str, Any]
    environ: Mapping[str, str]

    def one(self, section: str, key: str, default: Any = "") -> str:
        value = (self.document.get(section) or {}).get(key)
        return self._fill(default if value is None else value)

    def several(
        self, section: str, key: str, default: tuple[str, ...]
    ) -> tuple[str, ...]:
        values = (self.document.get(section) or {}).get(key, default) or ()
        if isinstance(values, str):
            raise SettingsError(f"{section}.{key} must be a list")
        return tuple(map(self._fill, values))

    def _fill(self, value: Any) -> str:
        return _PLACEHOLDER.sub(
            lambda match: self.environ.get(match[1], match[0]), str(value)
        )


def _parse_settings(reader: _SettingsReader) -> JobSettings:
    observability_enabled = _parse_bool(
        reader.one("observability", "enabled", "observability" in reader.document)
    )
    return JobSettings(
        input_path=reader.one("input", "path"),
        input_format=reader.one("input", "format", JobSettings.input_format),
        output_path=reader.one("output", "path"),
        dimension_path=reader.one("dimensions", "edge_regions_path") or None,
        record_path=(
            reader.one("observability", "path") if observability_enabled else None
        ),
        layout=TableLayout(
            file_format=reader.one("output", "format", DEFAULT_LAYOUT.file_format),
            mode=reader.one("output", "mode", DEFAULT_LAYOUT.mode),
            partition_columns=reader.several(
                "output", "partition_columns", DEFAULT_LAYOUT.partition_columns
            ),
            write_tasks=int(
                reader.one("spark", "coalesce_on_write", DEFAULT_LAYOUT.write_tasks)
            ),
        ),
        rules=_parse_rules(reader),
        app_name=reader.one("spark", "app_name", DEFAULT_APP_NAME),
        shuffle_partitions=int(reader.one("spark", "shuffle_partitions", 0)) or None,
    )


def _parse_rules(reader: _SettingsReader) -> RequestRules:
    return RequestRules(
        error_threshold=int(
            reader.one(
                "metrics", "error_status_threshold", DEFAULT_RULES.error_threshold
            )
        ),
        hit_values=reader.several(
            "metrics", "cache_hit_values", DEFAULT_RULES.hit_values
        ),
    )


def _read_document(path: str | os.PathLike | None) -> dict[str, Any]:
    default_file = resources.files(__package__) / "default_settings.yaml"
    source = Path(_LOCAL_SCHEME.sub("", os.fspath(path))) if path else default_file
    is_json = source.name.endswith(".json")
    if not is_json and yaml is None:
        raise SettingsError(
            "reading YAML settings needs PyYAML; install it or use a .json file"
        )
    try:
        text = source.read_text(encoding="utf-8")
    except OSError as error:
        raise SettingsError(
            f"the settings file {source} cannot be read: {error.strerror}"
        ) from error
    document = json.loads(text) if is_json else yaml.safe_load(text)
    if not isinstance(document, dict):
        raise SettingsError(f"{source} does not hold a mapping of sections")
    return document


def _normalize_folder_path(path: str) -> str:
    return _LOCAL_SCHEME.sub("", path).rstrip("/") + "/"


def _parse_bool(value: str) -> bool:
    if value.lower() not in _BOOLEAN_STRINGS:
        raise SettingsError(f"expected true or false, not {value!r}")
    return _BOOLEAN_STRINGS[value.lower()]


def _require_path(label: str, path: str) -> None:
    if not path:
        raise SettingsError(f"the {label} path is not set")
    if unresolved := _PLACEHOLDER.search(path):
        raise SettingsError(
            f"the {label} path needs the environment variable {unresolved[1]}"
        )
