"""Message constants and predicates for classifying login log events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five messages that the service writes to its log.
LOGGED_IN = "Connexion réussie"
LOGGED_OUT = "Déconnexion"
BAD_PASSWORD = "Mot de passe incorrect"
INACTIVE_ACCOUNT = "Compte désactivé"
UNKNOWN_EMAIL = "Email inexistant"

# Maps each logged request outcome to the success flag and message of its log row.
LOGGED_OUTCOMES = {
    "ok": (True, LOGGED_IN),
    "logged_out": (True, LOGGED_OUT),
    "bad_password": (False, BAD_PASSWORD),
    "inactive": (False, INACTIVE_ACCOUNT),
    "unknown_email": (False, UNKNOWN_EMAIL),
}


def succeeded_with(message: str) -> Column:
    return F.col("succes") & F.col("message").eqNullSafe(message)


def failed_with(message: str) -> Column:
    return is_failure() & F.col("message").eqNullSafe(message)


def is_failure() -> Column:
    return ~F.col("succes")


def is_dated() -> Column:
    return F.col("date_heure").isNotNull()


def is_user_event() -> Column:
    """Match rows that have both a user id and a timestamp."""
    return F.col("utilisateur_id").isNotNull() & is_dated()


def is_login() -> Column:
    """Match successful logins that have a user id and a timestamp.

    The message is checked because logouts are also flagged as successful.
    """
    return succeeded_with(LOGGED_IN) & is_user_event()
