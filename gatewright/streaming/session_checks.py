"""Validate requests against streaming session state, at a per-micro-batch cost that does not grow with history.

Each request is evaluated on arrival using keyed state (``token_state``) and appended to a table. A micro-batch never
reads the stream's earlier output. When a session or logout arrives after requests that it affects, or an event arrives
so late that its state may have been evicted, the token is only marked as revised.
``get_session_decisions`` re-evaluates the requests for those few tokens at read time. Every published version therefore
reads as if all rows so far had arrived in order, however late they were; lateness only affects the state size.

Tokens are stored as digests, both in the state and in the tables.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.clock import event_time, microseconds
from gatewright.functions.outcomes import first_match, has_outcome
from gatewright.functions.text import is_blank
from gatewright.operators.access import get_active_user_ids
from gatewright.operators.requests import is_operation, needs_session
from gatewright.plans.joins import lookup, union_all
from gatewright.plans.staging import materialize
from gatewright.schema import (
    API_REQUESTS,
    BIGINT,
    BOOLEAN,
    SESSIONS,
    STRING,
    TIMESTAMP,
    DayPartitioning,
    Field,
    Table,
)
from gatewright.streaming.runner import StreamRun
from gatewright.streaming.token_state import (
    DAWN,
    ISSUE,
    LOGOUT,
    NEVER,
    USE,
    track_tokens,
)

LATENESS = timedelta(hours=6)
# Bytes of the users table per token group in the state, equivalent to a few hundred users.
USER_BYTES_PER_GROUP = 16 * 1024

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SESSION_COLUMNS = ["valid_until", "valid_from", "owner_id"]

ARRIVAL_DECISIONS = Table(
    "arrival_decisions",
    (
        Field("request_id", BIGINT),
        Field("ts", TIMESTAMP),
        Field("token_digest", STRING),
        Field("is_logout", BOOLEAN),
        Field("outcome", STRING),
        Field("utilisateur_id", BIGINT),
    ),
    layout=DayPartitioning("ts"),
)
# The next two tables are partitioned by processing date, so each micro-batch writes to a single partition.
ISSUED_TOKENS = Table(
    "issued_tokens",
    (
        Field("token_digest", STRING),
        *[Field(name, BIGINT) for name in SESSION_COLUMNS],
        Field("seen_at", TIMESTAMP),
    ),
    layout=DayPartitioning("seen_at"),
)
REVISED_TOKENS = Table(
    "revised_tokens",
    (Field("token_digest", STRING), Field("seen_at", TIMESTAMP)),
    layout=DayPartitioning("seen_at"),
)


def check_sessions(
    config: StreamRun, source_db: Database, lateness: timedelta = LATENESS
) -> Database:
    """Validate the request stream against the stream of issued sessions and return the output tables.

    State is retained for ``lateness`` after a session expires, or after the last use of a token with no session,
    measured against the event time of the latest request.
    """
    digest = F.when(~is_blank("token"), F.sha2("token", 256)).alias("token_digest")
    sessions = config.feed(SESSIONS).filter(F.col("actif") & ~is_blank("token"))
    sessions = sessions.select(
        digest,
        microseconds("date_expiration").alias("valid_until"),
        F.coalesce(microseconds("date_creation"), F.lit(DAWN)).alias("valid_from"),
        F.col("utilisateur_id").alias("owner_id"),
    ).dropna()
    requests = config.feed(API_REQUESTS).filter(needs_session())
    requests = requests.select(
        "request_id", "ts", digest, is_operation("logout").alias("is_logout")
    )
    num_groups = config.bucket_count(
        "token_groups", source_db.users, USER_BYTES_PER_GROUP
    )
    tokens = track_tokens(
        _build_token_events(sessions, requests, lateness), "clock", num_groups
    )
    input_streams = {"sessions": sessions, "requests": requests, "tokens": tokens}

    def filter_to_active_users(df: DataFrame) -> DataFrame:
        return lookup(
            df,
            get_active_user_ids(source_db).toDF("owner_id"),
            "owner_id",
            "token_digest",
            "left_semi",
        )

    def process_batch(db: Database, batch: DataFrame) -> Database:
        batch = materialize(batch).withColumn("seen_at", F.localtimestamp())
        new_sessions, new_requests, updated_tokens = (
            batch.filter(F.col("part") == name).select(*df.columns, "seen_at")
            for name, df in input_streams.items()
        )
        token_states = filter_to_active_users(
            updated_tokens.drop("seen_at")
        ).withColumn("logout", _sort_key("logout_time", "logout_id"))
        return (
            db.append(
                ARRIVAL_DECISIONS,
                lookup(
                    new_requests, token_states, "token_digest", "request_id"
                ).withColumns(_decision_columns()),
            )
            .append(ISSUED_TOKENS, filter_to_active_users(new_sessions))
            .append(REVISED_TOKENS, updated_tokens.filter("in_doubt"))
        )

    stream = union_all(
        df.withColumn("part", F.lit(name)) for name, df in input_streams.items()
    )
    append_only_tables = [ARRIVAL_DECISIONS, ISSUED_TOKENS, REVISED_TOKENS]
    return config.keep_current(
        "session checks from keyed state",
        stream,
        process_batch,
        growing=append_only_tables,
    )


def get_session_decisions(db: Database, since: date | None = None) -> DataFrame:
    """Return the current decision for each request in the ``check_sessions`` tables, deduplicating redeliveries.

    If ``since`` is given, return only requests on or after that date. Earlier decisions are then scanned only as far
    back as a revised session that has not expired by that date could have been logged out.
    """
    decisions = _read_arrival_decisions(db, since)
    if not db.holds(REVISED_TOKENS):
        return decisions.distinct()
    is_revised = F.col("owner_id").isNotNull()
    updated_columns = {
        name: F.when(is_revised, value).otherwise(F.col(name))
        for name, value in _decision_columns().items()
    }
    updated_decisions = lookup(
        decisions, _get_revised_sessions(db, since), "token_digest", "request_id"
    ).withColumns(updated_columns)
    return updated_decisions.select(ARRIVAL_DECISIONS.columns).distinct()


def get_overturned_decisions(db: Database, since: date | None = None) -> DataFrame:
    """Return one row per request and ``arrival_outcome`` that differs from its ``get_session_decisions`` outcome.

    ``utilisateur_id`` is the session's user, regardless of the outcome. ``wrongly_admitted`` flags a request that
    was served although its token was invalid.
    """
    decisions = _read_arrival_decisions(db, since).withColumnRenamed(
        "outcome", "arrival_outcome"
    )
    return (
        lookup(
            decisions,
            _get_revised_sessions(db, since),
            "token_digest",
            "request_id",
            "inner",
        )
        .withColumns(
            {
                "outcome": _decision_columns()["outcome"],
                "utilisateur_id": F.col("owner_id"),
            }
        )
        .filter(F.col("outcome") != F.col("arrival_outcome"))
        .select("request_id", "ts", "utilisateur_id", "arrival_outcome", "outcome")
        .distinct()
        .withColumn("wrongly_admitted", has_outcome("invalid_token"))
    )


def _read_arrival_decisions(db: Database, since: date | None) -> DataFrame:
    return (
        db.read_since(ARRIVAL_DECISIONS, since) if since else db.read(ARRIVAL_DECISIONS)
    )


def _get_revised_sessions(db: Database, since: date | None) -> DataFrame:
    """Return ``SESSION_COLUMNS`` and the first effective ``logout`` for each revised token not expired by ``since``."""
    issued_tokens = db.read(ISSUED_TOKENS)
    if since:
        issued_tokens = issued_tokens.filter(
            F.col("valid_until") > (since - EPOCH) // MICROSECOND
        )
    sessions = materialize(
        issued_tokens.join(db.read(REVISED_TOKENS), "token_digest", "left_semi")
        .groupBy("token_digest")
        .agg(F.max(F.struct(SESSION_COLUMNS)).alias("session"))
        .select("token_digest", "session.*")
    )
    logouts = _read_arrival_decisions(
        db, since and _get_earliest_session_date(sessions)
    ).filter("is_logout")
    first_logouts = (
        lookup(logouts, sessions, "token_digest", "request_id", "inner")
        .filter(_is_within_session())
        .groupBy("token_digest")
        .agg(F.min(_request_sort_key()).alias("logout"))
    )
    return materialize(sessions.join(first_logouts, "token_digest", "left"))


def _get_earliest_session_date(sessions: DataFrame) -> date:
    """Return the earliest session start date: ``date.min`` if any is undated, or ``date.max`` if there are none."""
    earliest = sessions.agg(F.coalesce(F.min("valid_from"), F.lit(NEVER))).first()[0]
    return EPOCH + min(max(earliest * MICROSECOND, date.min - EPOCH), date.max - EPOCH)


def _build_token_events(
    sessions: DataFrame, requests: DataFrame, lateness: timedelta
) -> DataFrame:
    """Union sessions and requests into a single stream of token events.

    Only requests advance the watermark, because a session may be dated long before it arrives, or not at all.
    """
    session_events = sessions.toDF("token_digest", "until", "time", "id").withColumn(
        "kind", F.lit(ISSUE)
    )
    request_events = requests.dropna().select(
        "token_digest",
        F.lit(NEVER).alias("until"),
        microseconds("ts").alias("time"),
        F.col("request_id").alias("id"),
        F.when(F.col("is_logout"), LOGOUT).otherwise(USE).alias("kind"),
        event_time("ts").alias("clock"),
    )
    return union_all(
        [
            request_events.withWatermark(
                "clock", f"{lateness.total_seconds():f} seconds"
            ),
            session_events,
        ]
    )


def _decision_columns() -> dict[str, Column]:
    """Derive a request's outcome and user from its token's ``SESSION_COLUMNS`` and first effective ``logout``, if any."""
    is_valid = _is_within_session() & ~F.coalesce(
        F.col("logout") < _request_sort_key(), F.lit(False)
    )
    outcome = first_match(
        (F.col("token_digest").isNull(), "missing_token"),
        (is_valid & F.col("is_logout"), "logged_out"),
        (is_valid, "ok"),
        otherwise="invalid_token",
    )
    return {"outcome": outcome, "utilisateur_id": F.when(is_valid, F.col("owner_id"))}


def _is_within_session() -> Column:
    return (F.col("valid_from") <= microseconds("ts")) & (
        microseconds("ts") < F.col("valid_until")
    )


def _request_sort_key() -> Column:
    return F.struct(microseconds("ts").alias("time"), F.col("request_id").alias("id"))


def _sort_key(time_column: str, id_column: str) -> Column:
    return F.struct(F.col(time_column).alias("time"), F.col(id_column).alias("id"))
