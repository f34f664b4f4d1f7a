"""Settings shared by every job.

One frozen dataclass holds every rule that decides what counts: which keys are
placeholders, which tenants are excluded, which operating systems and captcha
step are accepted, when an account, IP or phone is flagged, the report windows
and the time zone that defines a day. The legacy preset reproduces the figures
of the older job that these reports replace.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Key values that stand for "no value" in the feeds and snapshots (exact match).
DEFAULT_PLACEHOLDERS = ("", " ", "#", "None", "Null", "null")

# Internal test tenants whose traffic never reaches the entity state.
DEFAULT_EXCLUDED_ORGS = tuple(f"internal_test_{i}" for i in range(1, 7))

# Proxy age limit of the legacy job: 5184 * 1000000 computed in 32 bits, which
# wraps to 889,032,704 ms (about 10.3 days) instead of 60 days.
LEGACY_PROXY_TTL_MS = 889_032_704

KINDS = ("smid", "tokenid", "ip", "phone")
RISK_KINDS = ("tokenid", "ip", "phone")
WINDOW_NAMES = ("1d", "7d", "30d", "total")


@dataclass(frozen=True)
class Settings:
    """Rules of the entity state and the reports.

    placeholders: identifier and organization strings treated as missing.
    excluded_orgs: tenants dropped from the entity feeds (not from the access log).
    mobile_os: operating systems an event must carry to be used at all.
    verified_step: the only captcha step that counts.
    score_threshold: an ae account score at or above it flags the account.
    proxy_ttl_ms: a proxy IP is flagged while event time minus catch time is below it.
    windows: day counts of the windowed report columns, besides "total".
    time_zone: zone whose midnights start the report windows.
    overall_extra_days: widens only the overall risk windows (legacy: 1).
    empty_as_null: report an empty count as NULL instead of 0 (legacy).
    daily_flag: "latest" (a day's latest event decides) or "any" (any flagged event).
    keep_captcha_placeholders: captcha account ids skip the placeholder check and a
        missing one becomes "#" (legacy).
    default_timeout: timeout of an endpoint missing from the timeout list.
    overall_label: organization value of the overall report rows.
    broadcast_row_limit: largest lookup table (rows) joined by broadcast.
    approx_rsd: relative standard deviation of approximate distinct counts.
    """

    placeholders: tuple[str, ...] = DEFAULT_PLACEHOLDERS
    excluded_orgs: tuple[str, ...] = DEFAULT_EXCLUDED_ORGS
    mobile_os: tuple[str, ...] = ("android", "ios")
    verified_step: str = "sverify"
    score_threshold: int = 700
    proxy_ttl_ms: int = 5_184_000_000
    windows: tuple[int, ...] = (1, 7, 30)
    time_zone: str = "UTC"
    overall_extra_days: int = 0
    empty_as_null: bool = False
    daily_flag: str = "latest"
    keep_captcha_placeholders: bool = False
    default_timeout: float = 0.0
    overall_label: str = "all"
    broadcast_row_limit: int = 1_000_000
    approx_rsd: float = 0.01

    def __post_init__(self) -> None:
        if self.daily_flag not in ("latest", "any"):
            raise ValueError(f"daily_flag must be 'latest' or 'any', not {self.daily_flag!r}")
        if None in self.placeholders:
            raise ValueError("NULL is always a placeholder; list only strings")
        if len(self.windows) != 3:
            raise ValueError("reports have exactly three day windows besides total")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()

# Settings of the legacy job, for migration comparisons: short proxy age limit,
# overall risk windows one day wider, NULL for empty counts, and captcha account
# ids taken as given.
LEGACY = Settings(
    proxy_ttl_ms=LEGACY_PROXY_TTL_MS,
    overall_extra_days=1,
    empty_as_null=True,
    keep_captcha_placeholders=True,
)
