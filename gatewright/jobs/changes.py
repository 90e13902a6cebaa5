"""Jobs that apply requests to a snapshot and publish the next one.

All changed tables are published atomically, along with each request's outcome. Requests already recorded in a
snapshot are not reapplied, so feeds may overlap between batches. For those requests, a job's result contains only
the recorded status, outcome and ids: tokens and names are not stored with outcomes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.credentials import (
    PasswordVerifier,
    PasswordHasher,
    hash_password,
    password_matches,
)
from gatewright.operators import (
    access_answers,
    accounts,
    batch,
    cascades,
    differences,
    replay,
    sessions,
)
from gatewright.operators.gates import authorize_operation
from gatewright.operators.requests import (
    is_operation,
    outcomes_to_record,
    get_distinct_requests,
)
from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize, materialize_concurrently
from gatewright.schema import API_REQUESTS, REQUEST_OUTCOMES, USERS
from gatewright.sources import files
from gatewright.sources.answers import write_answers
from gatewright.sources.inputs import read_input
from gatewright.sources.snapshots import Snapshot, publish_once, read_snapshot

# (current tables, all input requests) -> (updated tables, optional job result)
BatchProcessor = Callable[[Database, DataFrame], tuple[Database, DataFrame | None]]
# (current tables, unapplied requests) -> (updated tables, request decisions, optional job result)
ChangeHandler = Callable[
    [Database, DataFrame], tuple[Database, DataFrame, DataFrame | None]
]

DECISION = ["request_id", "status", "outcome"]


def register_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    hasher: PasswordHasher = hash_password,
) -> DataFrame:
    """Validate sign-ups, reject duplicate emails, create the users and assign them the default role."""

    def handle_requests(db: Database, requests: DataFrame):
        decisions = materialize(
            accounts.decide_signups(
                db, get_distinct_requests(requests, "register"), hasher
            )
        )
        result = decisions.select(
            *DECISION, "id", "email", "nom", "prenom", "date_creation"
        )
        return accounts.apply_signups(db, decisions), decisions, result

    job = _build_job_name("register_users", hasher)
    processor = _make_idempotent(handle_requests, "register")
    return _publish(spark, job, data_dir, out_dir, feed_dir, processor).report("result")


def login_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    check: PasswordVerifier = password_matches,
) -> DataFrame:
    """Authenticate login attempts, open a 24-hour session for each success and log the attempts.

    The published ``result`` also contains each client's JSON response in ``answer``.
    """

    def handle_requests(db: Database, requests: DataFrame):
        decisions = materialize(
            sessions.decide_logins(db, get_distinct_requests(requests, "login"), check)
        )
        response = access_answers.answer(F.col("token")).alias("answer")
        result = decisions.select(
            *DECISION, "utilisateur_id", "token", "date_expiration", response
        )
        return sessions.apply_logins(db, decisions), decisions, result

    job = _build_job_name("login_users", check)
    processor = _make_idempotent(handle_requests, "login")
    return (
        _publish(spark, job, data_dir, out_dir, feed_dir, processor)
        .report("result")
        .drop("answer")
    )


def logout_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply logouts: validate each token, revoke only its session and log the logout."""

    def handle_requests(db: Database, requests: DataFrame):
        decisions = materialize(
            sessions.decide_logouts(authorize_operation(db, requests, "logout"))
        )
        return (
            sessions.apply_logouts(db, decisions),
            decisions,
            decisions.select(*DECISION, "session_id", "utilisateur_id"),
        )

    processor = _make_idempotent(handle_requests, "logout")
    return _publish(
        spark, "logout_sessions", data_dir, out_dir, feed_dir, processor
    ).report("result")


def serve_access_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    check: PasswordVerifier = password_matches,
) -> DataFrame:
    """Apply logins and logouts, and build the service's JSON responses for them and for all rejected reads.

    The ``answers`` directory is written only after the sessions and log rows are published, so no client receives an
    unusable token. Returned responses have an empty token to make runs comparable; the real token is in
    ``new_token``. Tokens are issued only once: a successful login applied in an earlier batch gets no response.
    """

    def process_batch(db: Database, requests: DataFrame):
        updated_db, decisions = access_answers.process_access_requests(
            db, _filter_unapplied_requests(db, requests), check
        )
        responses = decisions.withColumns(
            {
                "sent": access_answers.answer(F.col("token")),
                "answer": access_answers.answer(F.lit("")),
            }
        )
        if db.holds(REQUEST_OUTCOMES):
            tokenless_columns = dict.fromkeys(
                ["sent", "answer"], access_answers.build_tokenless_response()
            )
            responses = union_all(
                [
                    responses,
                    db.recorded(REQUEST_OUTCOMES, requests).withColumns(
                        tokenless_columns
                    ),
                ]
            )
        output_columns = [
            "request_id",
            "operation",
            "status",
            F.col("token").alias("new_token"),
            "answer",
            "sent",
        ]
        result = responses.filter(access_answers.has_direct_response()).select(
            output_columns
        )
        return (
            updated_db.append(REQUEST_OUTCOMES, outcomes_to_record(decisions)),
            result,
        )

    snapshot = _publish(
        spark,
        _build_job_name("serve_access_answers", check),
        data_dir,
        out_dir,
        feed_dir,
        process_batch,
    )
    result = snapshot.report("result")
    if not files.exists(spark, f"{snapshot.folder}/answers"):
        write_answers(result.withColumn("answer", F.col("sent")), snapshot.folder)
    return result.drop("sent")


def update_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply authorized updates to names and the active flag, keeping the latest accepted update per user."""

    def handle_requests(db: Database, requests: DataFrame):
        decisions = materialize(
            accounts.decide_updates(
                db, authorize_operation(db, requests, "update_user")
            )
        )
        result = decisions.select(
            *DECISION,
            "target_id",
            "email",
            *accounts.EDITABLE_COLUMNS,
            "date_modification",
        )
        return accounts.apply_updates(db, decisions), decisions, result

    processor = _make_idempotent(handle_requests, "update_user")
    return _publish(
        spark, "update_users", data_dir, out_dir, feed_dir, processor
    ).report("result")


def delete_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply authorized account deletions and cascade them to role assignments, sessions and the login log."""

    def handle_requests(db: Database, requests: DataFrame):
        decisions = materialize(
            accounts.decide_deletions(
                db, authorize_operation(db, requests, "delete_user")
            )
        )
        result = decisions.select(*DECISION, "target_id", "email", "nom", "prenom")
        return accounts.apply_deletions(db, decisions), decisions, result

    processor = _make_idempotent(handle_requests, "delete_user")
    return _publish(
        spark, "delete_users", data_dir, out_dir, feed_dir, processor
    ).report("result")


def audit_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    check: PasswordVerifier = password_matches,
) -> DataFrame:
    """Append audit log rows for logins and logouts, without opening or revoking any session.

    The requests remain pending for ``login_users`` and ``logout_sessions``, which do not log them again. For a
    request logged by an earlier job, the existing log row is returned.
    """

    def process_batch(db: Database, requests: DataFrame):
        pending_requests = _filter_unapplied_requests(db, requests)
        decisions = materialize_concurrently(
            logins=sessions.classify_logins(
                db, get_distinct_requests(pending_requests, "login"), check
            ),
            logouts=sessions.decide_logouts(
                authorize_operation(db, pending_requests, "logout")
            ),
        )
        updated_db = sessions.log_decisions(db, union_all(decisions.values()))
        return updated_db, sessions.get_logged_rows(
            updated_db, requests.filter(is_operation("login", "logout"))
        )

    return _publish(
        spark,
        _build_job_name("audit_events", check),
        data_dir,
        out_dir,
        feed_dir,
        process_batch,
    ).report("result")


def apply_request_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    check: PasswordVerifier = password_matches,
    hasher: PasswordHasher = hash_password,
) -> DataFrame:
    """Process a batch of requests across all operations and return the change counts per table.

    All seven tables are rewritten, and every request's outcome is recorded in ``request_outcomes``.
    """

    def handle_requests(db: Database, requests: DataFrame):
        decisions = batch.decide_batch(db, requests, check=check, hasher=hasher)
        return batch.apply_batch(db, decisions), decisions.outcomes, None

    job = _build_job_name("apply_request_batch", check, hasher)
    return _publish(
        spark, job, data_dir, out_dir, feed_dir, _make_idempotent(handle_requests)
    ).merge_counts()


def replay_requests_in_order(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    check: PasswordVerifier = password_matches,
) -> DataFrame:
    """Return the outcome the live service would give each request, taking all earlier changes into account."""
    requests = read_input(spark, feed_dir or data_dir, API_REQUESTS)
    return replay.replay_requests(
        read_snapshot(spark, data_dir), requests, check=check
    ).drop("ts")


def replay_to_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed_dir: str | None = None,
    check: PasswordVerifier = password_matches,
    hasher: PasswordHasher = hash_password,
) -> DataFrame:
    """Replay all requests in order to rebuild the live service's tables, and return the row-level changes.

    All seven tables are rewritten, and every request's outcome is recorded in ``request_outcomes``.
    """

    def handle_requests(db: Database, requests: DataFrame):
        decisions = replay.decide_in_order(db, requests, check=check, hasher=hasher)
        return (
            batch.apply_batch(db, decisions),
            decisions.outcomes,
            differences.compute_row_diff(db, decisions),
        )

    job = _build_job_name("replay_to_snapshot", check, hasher)
    return _publish(
        spark, job, data_dir, out_dir, feed_dir, _make_idempotent(handle_requests)
    ).report("result")


def cascade_user_delete(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Preview the role assignments and sessions that the requested deletions remove, and the log rows they detach."""
    db = read_snapshot(spark, data_dir)
    requests = read_input(spark, feed_dir or data_dir, API_REQUESTS)
    deleted_ids = materialize(
        accounts.get_deleted_ids(
            accounts.decide_deletions(
                db, authorize_operation(db, requests, "delete_user")
            )
        )
    )
    dependent_rows = cascades.find_dependent_rows(db, USERS, deleted_ids)
    return dependent_rows.select(
        "table_name", "utilisateur_id", "row_id", "effect", "email_tentative"
    )


def user_change_history(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each user's names and active flag, which the service overwrites in place."""
    db = read_snapshot(spark, data_dir)
    requests = read_input(spark, feed_dir or data_dir, API_REQUESTS)
    return accounts.build_change_history(
        db,
        accounts.decide_updates(db, authorize_operation(db, requests, "update_user")),
    )


def accidental_lockouts(
    spark: SparkSession, data_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Find active users who would be locked out only because a requested update omits the active flag."""
    db = read_snapshot(spark, data_dir)
    requests = read_input(spark, feed_dir or data_dir, API_REQUESTS)
    return accounts.find_accidental_lockouts(
        db, authorize_operation(db, requests, "update_user")
    )


def _filter_unapplied_requests(db: Database, requests: DataFrame) -> DataFrame:
    return (
        db.unseen(REQUEST_OUTCOMES, requests.distinct())
        if db.holds(REQUEST_OUTCOMES)
        else requests
    )


def _make_idempotent(
    handler: ChangeHandler, operation: str | None = None
) -> BatchProcessor:
    """Wrap ``handler`` so that it receives only unapplied requests.

    If ``operation`` is given, the recorded outcomes of its previously applied requests are added to the result.
    """

    def process_batch(db: Database, requests: DataFrame):
        updated_db, decisions, result = handler(
            db, _filter_unapplied_requests(db, requests)
        )
        if operation and db.holds(REQUEST_OUTCOMES):
            operation_requests = (
                requests.filter(is_operation(operation))
                .select("request_id", "ts", "target_id")
                .distinct()
            )
            recorded = db.recorded(REQUEST_OUTCOMES, operation_requests).join(
                operation_requests.drop("ts"), "request_id"
            )
            recorded = recorded.withColumn("id", F.col("utilisateur_id"))
            result = union_all(
                [
                    result,
                    recorded.select(
                        [name for name in result.columns if name in recorded.columns]
                    ),
                ]
            )
        return (
            updated_db.append(REQUEST_OUTCOMES, outcomes_to_record(decisions)),
            result,
        )

    return process_batch


def _build_job_name(job: str, *functions: Callable) -> str:
    """Return the job name followed by the names of the functions that its result depends on."""
    return f"{job} with {', '.join(getattr(function, '__name__', type(function).__name__) for function in functions)}"


def _publish(
    spark: SparkSession,
    job: str,
    data_dir: str,
    out_dir: str | None,
    feed_dir: str | None,
    work: BatchProcessor,
) -> Snapshot:
    def build_snapshot():
        updated_db, result = work(
            read_snapshot(spark, data_dir),
            read_input(spark, feed_dir or data_dir, API_REQUESTS),
        )
        return updated_db, {} if result is None else {"result": result}

    return publish_once(
        spark, job, [data_dir, feed_dir or data_dir], out_dir, build_snapshot
    )
