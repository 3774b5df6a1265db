"""Tables updated incrementally by Structured Streaming. Late-arriving rows are always included."""

from hiremarts.streaming.aggregates import (
    live_current_steps,
    live_daily_transitions,
    live_sliding_nps,
)
from hiremarts.streaming.follow_ups import live_follow_ups
from hiremarts.streaming.live import LiveTable, read_feed
from hiremarts.streaming.marts import live_nps, live_position_approvals, live_rejections
from hiremarts.streaming.sessions import live_opening_sessions
from hiremarts.streaming.stalls import live_stalled_applications

__all__ = [
    "LiveTable",
    "live_current_steps",
    "live_daily_transitions",
    "live_follow_ups",
    "live_nps",
    "live_opening_sessions",
    "live_position_approvals",
    "live_rejections",
    "live_sliding_nps",
    "live_stalled_applications",
    "read_feed",
]
