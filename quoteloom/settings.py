"""Job settings and their defaults. Each class can be loaded from a JSON object file."""

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any, Self


@dataclass(frozen=True)
class Settings:
    """Base class for job settings."""

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load settings from a JSON file, using defaults for missing keys."""
        config = json.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        return cls(**{f.name: config[f.name] for f in fields(cls) if f.name in config})

    def _require_at_least(self, minimum: float, *names: str) -> None:
        for name in names:
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )


@dataclass(frozen=True)
class IngestSettings(Settings):
    """Ingest settings. The ingest date defaults to ``lookback_days`` before today."""

    lookback_days: int = 0

    def __post_init__(self) -> None:
        self._require_at_least(0, "lookback_days")


@dataclass(frozen=True)
class DigestSettings(Settings):
    """Digest settings. ``top_n`` is the number of entries in each ranking."""

    top_n: int = 10

    def __post_init__(self) -> None:
        self._require_at_least(1, "top_n")


@dataclass(frozen=True)
class ScreenerSettings(Settings):
    """Screener settings.

    ``thresholds`` maps a ratio to ``{"op", "value"}``; ``symbols`` is an optional symbol filter.
    """

    thresholds: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    symbols: Sequence[str] | None = None


def _default_alert_cooldown() -> int:
    return int(os.environ.get("ALERT_COOLDOWN_MS", 300_000))


@dataclass(frozen=True)
class AlertSettings(Settings):
    """Alert settings.

    ``cooldown_ms`` is the minimum interval between alerts for the same symbol and condition.
    """

    cooldown_ms: int = field(default_factory=_default_alert_cooldown)

    def __post_init__(self) -> None:
        self._require_at_least(0, "cooldown_ms")


@dataclass(frozen=True)
class BurstSettings(Settings):
    """Settings for volatility burst detection and the per-symbol alert cooldown.

    ``lateness_s`` is the allowed lateness: how long a window stays open for out-of-order messages.
    """

    window_size_s: int = 300
    slide_size_s: int = 60
    std_dev_threshold: float = 0.5
    min_ticks: int = 5
    cooldown_ms: int = 300_000
    lateness_s: int = 1

    def __post_init__(self) -> None:
        self._require_at_least(0, "std_dev_threshold", "cooldown_ms")
        self._require_at_least(1, "slide_size_s", "min_ticks", "lateness_s")
        self._require_at_least(self.slide_size_s, "window_size_s")
