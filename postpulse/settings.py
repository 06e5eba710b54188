"""Settings and defaults for the leaderboards and the scoring job."""

from dataclasses import dataclass
from datetime import timedelta
from math import gcd
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[end - length, end)`` that end at every multiple of ``slide`` since the epoch."""

    length: timedelta
    slide: timedelta = MINUTE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane(self) -> timedelta:
        """The pane duration: the GCD of length and slide, so no pane crosses a window boundary."""
        return gcd(self.length // MICROSECOND, self.slide // MICROSECOND) * MICROSECOND


@dataclass(frozen=True)
class Leaderboard:
    """Settings for ranking the top ``size`` entries in each sliding window."""

    window: SlidingWindow
    size: int

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a leaderboard needs at least one place")


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south < self.north and self.west < self.east):
            raise ValueError("a box needs south < north and west < east")


LAST_FIVE_MINUTES = SlidingWindow(FIVE_MINUTES)
HASHTAG_LEADERBOARD = Leaderboard(LAST_FIVE_MINUTES, size=25)
RETWEET_LEADERBOARD = Leaderboard(SlidingWindow(timedelta(minutes=300)), size=3)

PACIFIC = "America/Los_Angeles"
ENGLISH = "en"
HOME_COUNTRY = "United States of America"
# Approximate bounding box of the contiguous United States. Includes some ocean and foreign land.
MAINLAND_BOUNDS = BoundingBox(south=25.5, north=49.0, west=-125.0, east=-67.0)


def validate_time_zone(zone: str) -> None:
    """Raise ValueError if ``zone`` is not a known time zone name."""
    if zone != PACIFIC:
        try:
            ZoneInfo(zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone: {zone}") from None


@dataclass(frozen=True)
class ReportSettings:
    """Settings for a trend report's two leaderboards and the time zone of its headers."""

    hashtags: Leaderboard = HASHTAG_LEADERBOARD
    retweets: Leaderboard = RETWEET_LEADERBOARD
    zone: str = PACIFIC
    zone_label: str = "Pacific Time"

    def __post_init__(self) -> None:
        if self.hashtags.window.slide != self.retweets.window.slide:
            raise ValueError("both leaderboards of a report must have the same slide")
        validate_time_zone(self.zone)

    @property
    def slide(self) -> timedelta:
        """The interval between consecutive report blocks."""
        return self.hashtags.window.slide

    @property
    def longest_window(self) -> timedelta:
        """The maximum lookback of a report block."""
        return max(self.hashtags.window.length, self.retweets.window.length)


DEFAULT_REPORT_SETTINGS = ReportSettings()
