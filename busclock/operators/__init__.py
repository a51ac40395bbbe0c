"""Reusable table operators built from DataFrame primitives."""

from busclock.operators.broadcasting import broadcast_if_small
from busclock.operators.columns import flag_at_stop, filter_at_stop
from busclock.operators.edges import adjacent_pairs, route_edges
from busclock.operators.intervals import SessionPingJoin, join_sessions, join_sessions_full
from busclock.operators.nearest import nearest_stop, attach_stop_details, argmin

__all__ = ["broadcast_if_small", "flag_at_stop", "filter_at_stop",
           "adjacent_pairs", "route_edges", "SessionPingJoin", "join_sessions", "join_sessions_full",
           "nearest_stop", "attach_stop_details", "argmin"]
