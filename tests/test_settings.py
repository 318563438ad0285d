"""Tests for settings loading, validation and environment variable substitution."""

import json

import pytest

from edgetally.functions.requests import RequestRules
from edgetally.settings import (
    SETTINGS_ENV_VAR,
    JobSettings,
    SettingsError,
    load_settings,
)
from edgetally.sources.rollup_table import TableLayout

ENVIRON = {
    "INPUT_PATH": "s3a://bucket/in/",
    "OUTPUT_PATH": "s3a://bucket/out/",
    "OBSERVABILITY_PATH": "/records",
}

FULL_CONFIG_YAML = """
input: {format: csv, path: "${INPUT_PATH}dt=${DAY}"}
output: {path: "${OUTPUT_PATH}", format: orc, mode: append, partition_columns: []}
dimensions: {edge_regions_path: /regions}
metrics: {error_status_threshold: "${THRESHOLD}", cache_hit_values: [HIT]}
observability: {enabled: false, path: "${UNSET}"}
spark: {app_name: nightly, shuffle_partitions: 4, coalesce_on_write: 2}
"""


def write_settings_file(directory, name="settings.json", **sections):
    path = directory / name
    path.write_text(
        json.dumps({"input": {"path": "/in"}, "output": {"path": "/out"}, **sections})
    )
    return path


def test_default_settings_resolve_paths_from_environment():
    expected = JobSettings(
        "s3a://bucket/in/", "s3a://bucket/out/", "${DIMENSION_PATH}", "/records"
    )
    assert load_settings(environ=ENVIRON) == expected


def test_loads_all_yaml_keys(tmp_path):
    (tmp_path / "job.yaml").write_text(FULL_CONFIG_YAML)
    assert load_settings(
        tmp_path / "job.yaml", {**ENVIRON, "DAY": "2024-06-01", "THRESHOLD": "500"}
    ) == JobSettings(
        input_path="s3a://bucket/in/dt=2024-06-01",
        output_path="s3a://bucket/out/",
        dimension_path="/regions",
        record_path=None,
        input_format="csv",
        layout=TableLayout("orc", "append", (), 2),
        rules=RequestRules(500, ("HIT",)),
        app_name="nightly",
        shuffle_partitions=4,
    )


def test_explicit_path_overrides_environment_variable(tmp_path):
    explicit_path = write_settings_file(
        tmp_path, "named.json", input={"path": "/named"}
    )
    environ = {SETTINGS_ENV_VAR: str(write_settings_file(tmp_path))}
    assert load_settings(environ=environ) == JobSettings("/in", "/out")
    assert load_settings(explicit_path, environ).input_path == "/named"


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({"input": {}}, "input path is not set"),
        ({"input": {"path": "/logs/${FEED}"}}, "environment variable FEED"),
        ({"output": {"path": "${OUTPUT_PATH}"}}, "environment variable OUTPUT_PATH"),
        ({"observability": {"enabled": True}}, "record path is not set"),
        ({"observability": {"enabled": "perhaps"}}, "true or false"),
        ({"metrics": {"cache_hit_values": "HIT"}}, "must be a list"),
        ({"input": {"path": "/out/raw"}}, "inside the output path"),
        ({"input": {"path": "file:///out/raw"}}, "inside the output path"),
        ({"output": {"path": "/out", "mode": "merge"}}, "unknown save mode"),
        ({"spark": {"coalesce_on_write": "many"}}, "many"),
    ],
)
def test_rejects_invalid_settings(tmp_path, sections, complaint):
    with pytest.raises(SettingsError, match=complaint):
        load_settings(write_settings_file(tmp_path, **sections), {})


def test_missing_settings_file_raises(tmp_path):
    with pytest.raises(SettingsError, match="cannot be read"):
        load_settings(tmp_path / "typo.yaml", {})
