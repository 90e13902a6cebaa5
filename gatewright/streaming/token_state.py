"""Per-token streaming state, stored as keyed state with an event-time timeout.

Each token has a fixed-size entry however often it is used: its session, its earliest logout and its latest use.
Requests are never buffered. An entry is evicted when the watermark passes the session's expiry or, for a token
without a session, its latest use, so neither expired sessions nor guessed tokens accumulate.

Tokens are hashed into groups that share one state row, because a call from the JVM into pandas costs as much as
processing a few hundred tokens. Times are epoch microseconds, with the sentinels ``DAWN`` and ``NEVER`` replacing null.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAWN, NEVER = -(2**62), 2**62
# An idle group times out this long after its earliest entry expires, to avoid a separate timeout for each entry.
EVICTION_INTERVAL_MS = 3_600_000
ISSUE, USE, LOGOUT = range(3)
# ISSUE: a session valid from ``time`` to ``until`` for user ``id``. USE or LOGOUT: request ``id``, made at ``time``.
EVENT_COLUMNS = ["token_digest", "kind", "time", "until", "id"]


class Token(NamedTuple):
    """State aggregated from one token's events. The defaults represent an unseen token."""

    valid_until: int = DAWN
    valid_from: int = DAWN
    owner_id: int = 0
    logout_time: int = NEVER
    logout_id: int = 0
    first_use: int = NEVER
    last_use: int = DAWN

    def merged(self, other: "Token") -> "Token":
        """Merge two token states. The result is unaffected by event order or duplicates."""
        usage_range = min(self.first_use, other.first_use), max(
            self.last_use, other.last_use
        )
        return Token(
            *max(self.session, other.session),
            *min(self.logout, other.logout),
            *usage_range,
        )

    @property
    def session(self) -> tuple[int, int, int]:
        return self.valid_until, self.valid_from, self.owner_id

    @property
    def logout(self) -> tuple[int, int]:
        return self.logout_time, self.logout_id

    @property
    def has_session(self) -> bool:
        return self.valid_until != DAWN

    @property
    def matters_until(self) -> int:
        return self.valid_until if self.has_session else self.last_use


_STATE_ENTRY_SCHEMA = ", ".join(
    ["token_digest string", *[f"{name} long" for name in Token._fields]]
)


def track_tokens(
    events: DataFrame, event_time_column: str, num_groups: int
) -> DataFrame:
    """Emit one row per token in each micro-batch, with its current ``Token`` state and ``in_doubt`` flag.

    ``events`` is a stream of ``EVENT_COLUMNS`` with a watermark on ``event_time_column``. Late events are not dropped.
    """
    events = events.select(*EVENT_COLUMNS, event_time_column)
    return (
        events.mapInArrow(_compact_events, events.schema)
        .withColumn(
            "token_group", F.pmod(F.xxhash64("token_digest"), F.lit(num_groups))
        )
        .groupBy("token_group")
        .applyInPandasWithState(
            _update_group_state,
            outputStructType=f"{_STATE_ENTRY_SCHEMA}, in_doubt boolean",
            stateStructType=f"tokens array<struct<{_STATE_ENTRY_SCHEMA}>>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )


def in_doubt(previous: Token, update: Token, watermark_us: int) -> bool:
    """Return whether the token's state may give a wrong decision for an earlier request or one in ``update``.

    Always false as long as sessions arrive before their requests, and requests arrive in order ahead of the watermark.
    """
    current = previous.merged(update)
    if not current.has_session:
        return update.first_use < watermark_us
    late_session = current.session != previous.session and (
        previous.last_use != DAWN or current.valid_from < watermark_us
    )
    late_logout = (
        current.logout != previous.logout and current.logout_time <= previous.last_use
    )
    # A logout before the session starts has no effect, but masks any later, effective logout in the state entry.
    return late_session or late_logout or current.logout_time < current.valid_from


def _compact_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each token's uses and logouts to the first and last of each kind per batch, to limit hot-key skew.

    The last column, event time, has already advanced the watermark. It is set to null so Spark does not drop late rows.
    """
    for events in filter(len, batches):
        events = events.sort_by([(name, "ascending") for name in EVENT_COLUMNS])
        token = events["token_digest"]
        kind = events["kind"].to_numpy()
        is_boundary = pc.not_equal(token[1:], token[:-1]).to_numpy(
            zero_copy_only=False
        ) | (kind[1:] != kind[:-1])
        compacted = events.filter(
            np.r_[True, is_boundary] | np.r_[is_boundary, True] | (kind == ISSUE)
        )
        yield pa.record_batch(
            [
                *compacted.columns[:-1],
                pa.nulls(len(compacted), compacted.columns[-1].type),
            ],
            compacted.schema.names,
        )


def _update_group_state(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge one group's events into its state and evict expired entries. On timeout, this is called with no events."""
    watermark_ms = state.getCurrentWatermarkMs()
    watermark_us = 1000 * watermark_ms if watermark_ms else DAWN
    tokens = (
        {digest: Token(*entry) for digest, *entry in state.get[0]}
        if state.exists
        else {}
    )

    output_rows = []
    for digest, update in _aggregate_token_events(chunks).items():
        previous = tokens.get(digest, Token())
        tokens[digest] = previous.merged(update)
        output_rows.append(
            (digest, *tokens[digest], in_doubt(previous, update, watermark_us))
        )

    unexpired = {
        digest: token
        for digest, token in tokens.items()
        if token.matters_until >= watermark_us
    }
    if unexpired:
        state.update(([(digest, *token) for digest, token in unexpired.items()],))
        earliest_expiry_ms = (
            min(token.matters_until for token in unexpired.values()) // 1000
        )
        state.setTimeoutTimestamp(
            max(earliest_expiry_ms, watermark_ms) + EVICTION_INTERVAL_MS
        )
    else:
        state.remove()
    if output_rows:
        yield pd.DataFrame(
            output_rows, columns=["token_digest", *Token._fields, "in_doubt"]
        )


def _aggregate_token_events(chunks: Iterator[pd.DataFrame]) -> dict[str, Token]:
    updates: dict[str, Token] = {}
    for chunk in chunks:
        for digest, kind, time, until, entity_id in zip(
            *[chunk[name].tolist() for name in EVENT_COLUMNS]
        ):
            if kind == ISSUE:
                update = Token(valid_until=until, valid_from=time, owner_id=entity_id)
            elif kind == LOGOUT:
                update = Token(
                    logout_time=time, logout_id=entity_id, first_use=time, last_use=time
                )
            else:
                update = Token(first_use=time, last_use=time)
            updates[digest] = (
                updates[digest].merged(update) if digest in updates else update
            )
    return updates
