"""Interval joins of dispatch sessions and GPS pings.

A session ``[start, end]`` (inclusive) of vehicle ``userid`` owns the pings of
that vehicle whose device time lies inside it. Joining on the vehicle alone
makes every session meet every ping of its vehicle. Instead, time is cut into
blocks whose length is a power of two:

1. A session goes to the blocks just longer than itself, and so touches at most
   two of them, whether it lasts minutes or was left open for years.
2. A ping looks up one block for each block length that its vehicle's sessions
   use, a handful, and there meets only sessions that are close in time. The
   work grows in line with the pings and sessions of a vehicle, however long
   its history is.
3. Pings of vehicles that were never dispatched (the unconfigured ``0000``
   placeholder can hold a third of all rows) have no block length to look up
   and drop out first.

The sessions are broadcast while their number is small (checked); beyond that
both sides are shuffled by vehicle and block. Repeated session rows are joined
once and multiplied afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busclock.operators.broadcasting import broadcast_if_small

SESSION_KEYS = ["userid", "sessionstarttime", "sessionendtime", "routeid"]
PING_COLUMNS = ["longitude", "latitude", "timestamp", "vehicle_no"]
# The shortest block is 2**22 ms, 70 minutes; the longest holds every time after (or before) the epoch.
SHORTEST, LONGEST = 22, 63


def session_multiset(dispatch: DataFrame) -> DataFrame:
    """Distinct (userid, start, end, routeid) with the number of input rows as ``_copies``."""
    return dispatch.groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("_copies"))


def repeat_rows(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Emit each row ``copies`` times and drop the count column."""
    return (df.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int"))))
            .drop("_rep", copies))


def _block(ms: str, level: str) -> Column:
    """The number of the block of 2**level ms that holds an instant."""
    return F.call_function("shiftright", F.col(ms), F.col(level))


def session_blocks(sessions: DataFrame) -> DataFrame:
    """Sessions with both bounds in order, once for each block they touch: ``_level`` and ``_block``."""
    span = F.try_subtract("sessionendtime", "sessionstarttime")
    level = F.least(F.greatest(F.length(F.bin(span)), F.lit(SHORTEST)), F.lit(LONGEST))
    bounded = sessions.where(F.col("sessionstarttime") <= F.col("sessionendtime"))
    touched = F.array_distinct(F.array(_block("sessionstarttime", "_level"), _block("sessionendtime", "_level")))
    return (bounded.withColumn("_level", F.when(span.isNull(), F.lit(LONGEST)).otherwise(level))
            .withColumn("_block", F.explode(touched)))


class SessionPingJoin:
    """The shared pieces of the session-ping interval join, built once per plan."""

    def __init__(self, dispatch: DataFrame, gps: DataFrame, ping_cols=None):
        self.ping_cols = list(ping_cols or PING_COLUMNS)
        self.sessions = session_multiset(dispatch)
        self.pings = gps.select(*dict.fromkeys(self.ping_cols + ["vehicle_no", "timestamp"]))
        blocks = session_blocks(self.sessions)
        rows = blocks.count()
        levels = broadcast_if_small(blocks.groupBy(F.col("userid").alias("_v")).agg(F.collect_set("_level").alias("_levels")), rows=rows)
        looked_up = (self.pings.join(levels, F.col("vehicle_no") == F.col("_v"))
                     .withColumn("_ping_level", F.explode("_levels")).drop("_v", "_levels"))
        self.pairs = looked_up.join(
            broadcast_if_small(blocks, rows=rows),
            (F.col("vehicle_no") == F.col("userid")) & (F.col("_ping_level") == F.col("_level"))
            & (_block("timestamp", "_ping_level") == F.col("_block"))
            & F.col("timestamp").between(F.col("sessionstarttime"), F.col("sessionendtime")))

    def matched(self, multiply: bool = True) -> DataFrame:
        """Every (session row, ping row) pair in range, repeats multiplied."""
        out = self.pairs.select(*SESSION_KEYS, "_copies", *self.ping_cols)
        return repeat_rows(out) if multiply else out

    def sessions_without_pings(self, multiply: bool = True) -> DataFrame:
        """Session rows that own no ping (null or reversed bounds included)."""
        hit = self.pairs.select(*[F.col(k).alias("_h_" + k) for k in SESSION_KEYS]).distinct()
        cond = None
        for k in SESSION_KEYS:
            c = F.col(k).eqNullSafe(F.col("_h_" + k))
            cond = c if cond is None else cond & c
        out = self.sessions.join(hit, cond, "left_anti")
        return repeat_rows(out) if multiply else out

    def _owned(self) -> DataFrame:
        """The vehicles and times at which some session owns the pings."""
        return self.pairs.select(F.col("vehicle_no").alias("_ov"), F.col("timestamp").alias("_ot")).distinct()

    def pings_in_sessions(self) -> DataFrame:
        """Ping rows that at least one session owns, each once."""
        return self.pings.join(self._owned(), (F.col("vehicle_no") == F.col("_ov")) & (F.col("timestamp") == F.col("_ot")), "left_semi")

    def pings_outside_sessions(self) -> DataFrame:
        """Ping rows that no session owns: undispatched vehicles, null times, or out of range."""
        return self.pings.join(self._owned(), (F.col("vehicle_no") == F.col("_ov")) & (F.col("timestamp") == F.col("_ot")), "left_anti")


def _session_side(df: DataFrame, ping_cols) -> DataFrame:
    return df.select("sessionstarttime", "sessionendtime", "routeid",
                     *[F.lit(None).cast(t).alias(c) for c, t in ping_cols])


def join_sessions(dispatch: DataFrame, gps: DataFrame, how: str = "left",
                  ping_cols=None) -> DataFrame:
    """Interval join of sessions and pings: ``inner``, ``left`` (the default) or ``full``.

    Output: sessionstarttime, sessionendtime, routeid, then the ping columns
    (default longitude, latitude, timestamp, vehicle_no). A session without
    pings gives one row per session row with null ping columns; with ``full``
    every ping outside all sessions gives one row with null session columns.
    """
    j = SessionPingJoin(dispatch, gps, ping_cols)
    types = dict(gps.dtypes)
    cols = j.ping_cols
    out = j.matched().select("sessionstarttime", "sessionendtime", "routeid", *cols)
    if how in ("left", "full"):
        empty = _session_side(j.sessions_without_pings(), [(c, types[c]) for c in cols])
        out = out.unionByName(empty)
    if how == "full":
        lone = j.pings_outside_sessions().select(
            F.lit(None).cast("bigint").alias("sessionstarttime"), F.lit(None).cast("bigint").alias("sessionendtime"),
            F.lit(None).cast("string").alias("routeid"), *cols)
        out = out.unionByName(lone)
    return out


def join_sessions_full(dispatch: DataFrame, gps: DataFrame) -> DataFrame:
    """Full outer interval join: matched pairs, sessions without pings, pings outside sessions."""
    return join_sessions(dispatch, gps, "full")
