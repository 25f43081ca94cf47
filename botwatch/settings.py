"""Parameters of the detection rule and the ban list.

The defaults are the detector's production settings: more than 20
requests from one address in a 10-second window is a bot, events may be
10 minutes late, and a ban lasts 10 minutes after the latest detection.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ban length in seconds: an address is released this long after its
# latest detection.
BAN_SECONDS = 600

# How far back the click-rate and transition reports look, in seconds.
LOOKBACK_SECONDS = 600

# Valid range of wire `unix_time` values: 0001-01-01 is excluded, the
# upper bound is 9999-12-31 23:59:59 UTC.
MIN_UNIX_TIME = 0
MAX_UNIX_TIME = 253402300799

# The exact event-type spellings that count as clicks and views; any other
# non-null type still counts as a request.
CLICK = "click"
VIEW = "view"


@dataclass(frozen=True)
class DetectionRule:
    """A rate rule: more than ``limit`` requests in a window is a detection.

    ``window_seconds`` is the window length, ``slide_seconds`` the distance
    between window starts (equal to the length for tumbling windows), and
    ``lateness_seconds`` the watermark delay used by the streaming forms.
    """

    window_seconds: int = 10
    slide_seconds: int | None = None
    limit: int = 20
    lateness_seconds: int = 600

    @property
    def slide(self) -> int:
        return self.slide_seconds or self.window_seconds

    def __post_init__(self) -> None:
        if self.window_seconds <= 0 or self.slide <= 0:
            raise ValueError("window and slide must be positive")
        if self.limit < 0:
            raise ValueError("limit must not be negative")
