"""Build client responses for logins, logouts and rejected read requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.credentials import PasswordVerifier, password_matches
from gatewright.functions.documents import to_json_document
from gatewright.functions.log_events import LOGGED_IN
from gatewright.functions.outcomes import first_match, has_outcome, with_outcome
from gatewright.operators import sessions
from gatewright.operators.change_answers import refusal
from gatewright.operators.gates import authorize, filter_policy
from gatewright.operators.requests import (
    get_protected_requests,
    is_operation,
    get_distinct_requests,
)
from gatewright.operators.serving import read_outcome, with_target
from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize, materialize_concurrently

READ_OPERATIONS = ("profile", "logs", "list_users", "get_user", "user_permissions")
# The exact message that the service returns on logout.
LOGOUT_RESPONSE_MESSAGE = "Déconnexion réussie"


def process_access_requests(
    db: Database, requests: DataFrame, verifier: PasswordVerifier = password_matches
) -> tuple[Database, DataFrame]:
    """Apply logins and logouts, and return the updated database with the login, logout and read outcomes.

    All requests are evaluated against the input snapshot. Logouts and reads are authorized in a single pass.
    """
    protected_requests = get_protected_requests(
        requests.filter(is_operation("logout", *READ_OPERATIONS))
    )
    logins, auth_results = materialize_concurrently(
        logins=sessions.decide_logins(
            db, get_distinct_requests(requests, "login"), verifier
        ),
        calls=authorize(
            db, protected_requests, filter_policy("logout", *READ_OPERATIONS)
        ),
    ).values()
    logouts = materialize(
        sessions.decide_logouts(auth_results.filter(is_operation("logout")))
    )
    reads = with_outcome(
        with_target(db, auth_results.filter(is_operation(*READ_OPERATIONS))),
        read_outcome(F.col("target_stored")),
    )
    session_decisions = union_all([logins, logouts])
    updated_db = sessions.log_decisions(
        sessions.issue_sessions(sessions.revoke_sessions(db, logouts), logins),
        session_decisions,
    )
    return updated_db, union_all([session_decisions, reads])


def has_direct_response() -> Column:
    """Match logins, logouts and rejected reads. Responses to accepted reads are built by ``serving``."""
    return is_operation("login", "logout") | (
        is_operation(*READ_OPERATIONS) & ~has_outcome("ok")
    )


def answer(token: Column) -> Column:
    """Build the JSON response for a decision matching ``has_direct_response``. Successful logins include ``token``."""
    user = F.struct(
        F.col("utilisateur_id").alias("id"), "email", "nom", "prenom"
    ).alias("user")
    expiry = F.col("date_expiration").alias("expiresAt")
    return first_match(
        (
            has_outcome("ok"),
            to_json_document(
                F.lit(LOGGED_IN).alias("message"), token.alias("token"), user, expiry
            ),
        ),
        otherwise=build_tokenless_response(),
    )


def build_tokenless_response() -> Column:
    """Build the responses that depend only on the outcome. Return null for a successful login."""
    return F.when(
        has_outcome("logged_out"),
        to_json_document(F.lit(LOGOUT_RESPONSE_MESSAGE).alias("message")),
    ).otherwise(refusal())
