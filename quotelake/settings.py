"""Parameters of the jobs, with the defaults the quote and forum workloads use."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class AnomalySettings:
    medium: float = 0.20   # fraction move from previous close that flags a quote
    high: float = 0.30     # fraction move that makes it a high-severity event


@dataclass(frozen=True)
class FeatureSettings:
    short_rows: int = 7        # "7d" frames count quotes, not days
    long_rows: int = 30
    momentum_lag: int = 7
    periods_per_year: int = 252
    large_move_pct: float = 1.0


@dataclass(frozen=True)
class SignalSettings:
    enabled: bool = True
    golden_cross: bool = True
    momentum_surge: bool = True
    oversold_bounce: bool = True
    low_vol_uptrend: bool = True
    surge_min_pct: float = 3.0
    low_vol_max: float = 2.0
    low_vol_min_pct: float = 1.0


@dataclass(frozen=True)
class MentionSettings:
    lookback_hours: int = 24
    posts_per_community: int = 100
    comments_per_post: int = 20
    min_mentions: int = 2
    per_community_top: int = 50
    overall_top: int = 20
    auto_add_top_n: int = 5
    auto_add_min_mentions: int = 10
    scan_zone: str = "America/New_York"
    scan_hours: tuple[int, ...] = (0, 6, 12, 18)   # local time of the scheduled scans


@dataclass(frozen=True)
class Settings:
    anomaly: AnomalySettings = field(default_factory=AnomalySettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    signals: SignalSettings = field(default_factory=SignalSettings)
    mentions: MentionSettings = field(default_factory=MentionSettings)
    source: str = "alphavantage"
    pipeline_version: str = "1.0.0"
    # Ingest universe when neither an explicit list nor a watchlist is given.
    default_universe: tuple[str, ...] = ("AAPL", "GOOGL", "MSFT", "AMZN", "TSLA")
    digest_top_n: int = 10
    risk_bands: tuple[float, float] = (20.0, 40.0)


DEFAULT = Settings()

# The scan time the forum and digest examples use.
EXAMPLE_SCAN_TIME = datetime(2026, 3, 16, 12, 0, 0, tzinfo=timezone.utc)
