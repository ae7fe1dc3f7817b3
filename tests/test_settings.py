import pytest

from sluicegate import (
    IngestSettings,
    RecoveryPolicy,
    RetryPolicy,
    SettingsError,
    open_table,
)
from sluicegate.sinks.tables import CatalogTable, FolderTable


def test_defaults():
    settings = IngestSettings.from_text()
    assert (settings.batch_size, settings.max_inflight) == (100, 10_000)
    assert (settings.ack_timeout_ms, settings.max_bytes) == (30_000, 1_048_576)
    assert RecoveryPolicy() == RecoveryPolicy(
        retries=5, backoff_ms=3_000, timeout_ms=30_000
    )


def test_parses_string_values():
    settings = IngestSettings.from_text(
        batch_size="500", max_inflight="007", ack_timeout="60 sec", max_size="5 MB"
    )
    assert settings == IngestSettings(500, 7, 60_000, 5 * 1024**2)
    assert IngestSettings.from_text(ack_timeout="2MIN").ack_timeout_ms == 120_000
    assert IngestSettings.from_text(max_size="64kb").max_bytes == 65_536


@pytest.mark.parametrize(
    "typed",
    [
        {"batch_size": "-1"},
        {"batch_size": "0"},
        {"batch_size": ""},
        {"batch_size": "1\n"},
        {"max_inflight": "2147483648"},
        {"ack_timeout": "30"},
        {"ack_timeout": "1 MB"},
        {"max_size": "1 MiB"},
        {"max_size": " 1 MB"},
        {"unknown_fields": "drop"},
    ],
    ids=str,
)
def test_rejects_invalid_settings(typed):
    with pytest.raises(SettingsError):
        IngestSettings.from_text(**typed)


def test_rejects_invalid_policies():
    with pytest.raises(SettingsError):
        RetryPolicy(max_attempts=0)
    with pytest.raises(SettingsError):
        RecoveryPolicy(retries=-1)


@pytest.mark.parametrize("target", [None, "", " \t"])
def test_open_table_requires_target(spark, target):
    with pytest.raises(SettingsError):
        open_table(spark, target)


def test_open_table_accepts_catalog_name_or_folder_path(spark, tmp_path):
    assert isinstance(open_table(spark, "lake.guard.events"), CatalogTable)
    assert isinstance(open_table(spark, str(tmp_path)), FolderTable)
