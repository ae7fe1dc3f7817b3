"""Sink settings, their defaults, and parsing of user-supplied values."""

import re
from dataclasses import dataclass
from typing import Literal

MAX_COUNT = 2**31 - 1

# Accepted formats for a count, and for a quantity with a unit such as "30 sec" or "64kb".
COUNT_PATTERN = "[0-9]+"
QUANTITY_PATTERN = "([0-9]{1,9}) ?([A-Za-z]+)"

# Lowercase unit names mapped to milliseconds and to bytes.
DURATION_UNITS = {"ms": 1, "sec": 1_000, "min": 60_000}
SIZE_UNITS = {"b": 1, "kb": 1024, "mb": 1024**2, "gb": 1024**3}


class SettingsError(ValueError):
    """Raised when a setting is missing, out of range or malformed."""


def _parse_count(name: str, text: str) -> int:
    if not re.fullmatch(COUNT_PATTERN, text):
        raise SettingsError(f"{name} must be a positive integer, got {text!r}")
    return int(text)


def _parse_quantity(name: str, text: str, units: dict[str, int]) -> int:
    match = re.fullmatch(QUANTITY_PATTERN, text)
    if not match or match[2].lower() not in units:
        raise SettingsError(
            f"{name} must be a number and one of {list(units)}, got {text!r}"
        )
    return int(match[1]) * units[match[2].lower()]


@dataclass(frozen=True)
class IngestSettings:
    """Settings for message validation, batching and acknowledgement.

    Attributes:
        batch_size: Messages per batch, wherever messages are batched or committed atomically.
        max_inflight: Number of unacknowledged records at which a channel is under backpressure.
        ack_timeout_ms: How long a send waits for an acknowledgement.
        max_bytes: The maximum accepted message size.
        unknown_fields: Whether to reject a record with a top-level key that is not in the schema.
        split_arrays: Whether to split a top-level array into one record per element.
    """

    batch_size: int = 100
    max_inflight: int = 10_000
    ack_timeout_ms: int = 30_000
    max_bytes: int = 1_048_576
    unknown_fields: Literal["reject", "ignore"] = "reject"
    split_arrays: bool = False

    def __post_init__(self) -> None:
        for name in ("batch_size", "max_inflight"):
            if not 1 <= getattr(self, name) <= MAX_COUNT:
                raise SettingsError(f"{name} must be between 1 and {MAX_COUNT}")
        for name in ("ack_timeout_ms", "max_bytes"):
            if getattr(self, name) < 0:
                raise SettingsError(f"{name} must not be negative")
        if self.unknown_fields not in ("reject", "ignore"):
            raise SettingsError("unknown_fields must be 'reject' or 'ignore'")

    @classmethod
    def from_text(
        cls,
        *,
        batch_size: str | None = None,
        max_inflight: str | None = None,
        ack_timeout: str | None = None,
        max_size: str | None = None,
        **options,
    ) -> "IngestSettings":
        """Parse settings from strings, e.g. ``ack_timeout="60 sec"``. ``None`` uses the default."""
        if batch_size is not None:
            options["batch_size"] = _parse_count("batch_size", batch_size)
        if max_inflight is not None:
            options["max_inflight"] = _parse_count("max_inflight", max_inflight)
        if ack_timeout is not None:
            options["ack_timeout_ms"] = _parse_quantity(
                "ack_timeout", ack_timeout, DURATION_UNITS
            )
        if max_size is not None:
            options["max_bytes"] = _parse_quantity("max_size", max_size, SIZE_UNITS)
        return cls(**options)


@dataclass(frozen=True)
class RecoveryPolicy:
    """Policy for restarting a stream after a transient failure.

    Attributes:
        retries: Maximum number of consecutive restarts without progress.
        backoff_ms: The delay before each restart.
        timeout_ms: How long a restarted stream may stall before its first micro-batch completes.
    """

    retries: int = 5
    backoff_ms: int = 3_000
    timeout_ms: int = 30_000

    def __post_init__(self) -> None:
        if min(self.retries, self.backoff_ms, self.timeout_ms) < 0:
            raise SettingsError("recovery settings must not be negative")


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and backoff for messages routed to retry.

    Attributes:
        max_attempts: Maximum number of attempts per message; ``None`` retries indefinitely.
        backoff_ms: The delay before the next attempt.
    """

    max_attempts: int | None = 5
    backoff_ms: int = 3_000

    def __post_init__(self) -> None:
        if self.max_attempts is not None and self.max_attempts < 1:
            raise SettingsError("max_attempts must be at least 1")
        if self.backoff_ms < 0:
            raise SettingsError("backoff_ms must not be negative")


DEFAULT_SETTINGS = IngestSettings()
DEFAULT_RECOVERY = RecoveryPolicy()
DEFAULT_RETRY = RetryPolicy()
