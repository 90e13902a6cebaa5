"""Build client responses for sign-up, update and delete requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.documents import to_json_document
from gatewright.functions.outcomes import first_match, has_outcome, map_values
from gatewright.operators import accounts
from gatewright.operators.gates import authorize_operation
from gatewright.operators.requests import get_distinct_requests
from gatewright.plans.joins import union_all
from gatewright.plans.staging import materialize_concurrently

# The service's message for each successful outcome, and the user fields returned after the id.
SUCCESS_RESPONSES = {
    "created": (
        "Utilisateur créé avec succès",
        ["email", "nom", "prenom", "date_creation"],
    ),
    "updated": (
        "Utilisateur mis à jour",
        ["email", "nom", "prenom", "actif", "date_modification"],
    ),
    "deleted": ("Utilisateur supprimé", ["email", "nom", "prenom"]),
}
# The service's error message for each rejection reason.
ERROR_MESSAGES = {
    "missing_fields": "Email et mot de passe requis",
    "duplicate_email": "Email déjà utilisé",
    "unknown_email": "Email ou mot de passe incorrect",
    "bad_password": "Email ou mot de passe incorrect",
    "inactive": "Compte désactivé",
    "missing_token": "Token manquant",
    "invalid_token": "Token invalide ou expiré",
    "forbidden": "Permission refusée",
    "not_found": "Utilisateur non trouvé",
    "self_delete": "Vous ne pouvez pas supprimer votre propre compte",
    "invalid": "Erreur serveur",
}


def decide_changes(db: Database, requests: DataFrame) -> DataFrame:
    """Evaluate distinct sign-ups, updates and deletes against the stored tables. Created users get a ``new_id``."""
    signups = accounts.decide_signups(db, get_distinct_requests(requests, "register"))
    decisions = materialize_concurrently(
        signups=signups.drop("password_hash").withColumnRenamed("id", "new_id"),
        edits=accounts.decide_updates(
            db, authorize_operation(db, requests, "update_user")
        ),
        deletions=accounts.decide_deletions(
            db, authorize_operation(db, requests, "delete_user")
        ),
    )
    return union_all(decisions.values())


def answer(created_id: Column) -> Column:
    """Build the JSON response for a change request from its outcome."""
    user_id = (
        F.when(has_outcome("created"), created_id)
        .otherwise(F.col("target_id"))
        .alias("id")
    )
    success_cases = [
        (
            has_outcome(outcome),
            to_json_document(
                F.lit(message).alias("message"),
                F.struct(user_id, *fields).alias("user"),
            ),
        )
        for outcome, (message, fields) in SUCCESS_RESPONSES.items()
    ]
    return first_match(*success_cases, otherwise=refusal())


def refusal() -> Column:
    """Build the JSON error response. Malformed bodies yield null because they never reach the service's handlers."""
    return F.when(
        has_outcome(*ERROR_MESSAGES),
        to_json_document(map_values("outcome", ERROR_MESSAGES).alias("error")),
    )
