"""Create a copy of the stored tables with PII and credentials pseudonymized.

A pseudonym is the HMAC-SHA-256 of a value, truncated to 128 bits. It depends only on the value, its kind and the
secret, so joins and counts are preserved without a mapping table or a shuffle. It cannot be reversed or recomputed
without the secret. Ids, timestamps and value frequencies are unchanged, so the copy is pseudonymous, not
anonymous.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.plans.joins import lookup, union_all
from gatewright.schema import LOGIN_LOG, SESSIONS, STORED_TABLES, USERS
from gatewright.sources.inputs import create_literal_df

# The kind of value in each pseudonymized column. Equal values get equal pseudonyms only within a kind.
PII_COLUMN_KINDS = {
    USERS: {"email": "email", "nom": "nom", "prenom": "prenom"},
    SESSIONS: {"token": "token"},
    LOGIN_LOG: {"email_tentative": "email", "adresse_ip": "ip", "user_agent": "client"},
}
EMAIL_DOMAIN = "@pseudonym.invalid"
# Sentinel that never matches the hash of any password.
LOCKED_HASH = "!"
PSEUDONYM_DIGITS = 32

# Key stretching: each brute-force guess at a weak secret costs this many hash iterations.
KDF_ITERATIONS = 200_000
# The SHA-256 block size and the HMAC inner and outer key padding bytes (RFC 2104).
BLOCK_BYTES, INNER_PAD, OUTER_PAD = 64, 0x36, 0x5C


class Pseudonymizer:
    """Generates deterministic pseudonyms keyed by a secret."""

    def __init__(self, spark: SparkSession, secret: bytes | str) -> None:
        if not secret:
            raise ValueError("The secret must not be empty.")
        secret = secret.encode() if isinstance(secret, str) else secret
        key = hashlib.pbkdf2_hmac(
            "sha256", secret, b"gatewright pseudonyms", KDF_ITERATIONS
        )
        self.key_label = hmac.digest(key, b"label", "sha256").hex()[:16]
        padded_keys = [
            bytes(byte ^ pad for byte in key.ljust(BLOCK_BYTES, b"\0"))
            for pad in (INNER_PAD, OUTER_PAD)
        ]
        # Pass the keys as scalar subqueries, because literals would leak into query plans and event logs.
        self._inner, self._outer = (
            create_literal_df(spark, ["key"], [(value,)]).scalar()
            for value in padded_keys
        )

    def of(self, column: str, kind: str) -> Column:
        """Pseudonymize ``column`` as ``<kind>-<hex digest>``, plus a reserved domain for emails. Nulls stay null."""
        message = F.concat(F.lit(f"{kind}:"), column).cast("binary")
        digest = F.sha2(
            F.concat(self._outer, F.unhex(F.sha2(F.concat(self._inner, message), 256))),
            256,
        )
        suffix = EMAIL_DOMAIN if kind == "email" else ""
        return F.concat(
            F.lit(f"{kind}-"), F.left(digest, F.lit(PSEUDONYM_DIGITS)), F.lit(suffix)
        )


def pseudonymize(db: Database, pseudonymizer: Pseudonymizer) -> Database:
    """Return a pseudonymized copy of the seven stored tables as full overwrites. Other snapshot data is excluded."""
    output_db = Database(
        db.spark,
        {
            table.name: db.versions[table.name]
            for table in STORED_TABLES
            if db.holds(table)
        },
    )
    for table in STORED_TABLES:
        replacements = {
            column: pseudonymizer.of(column, kind)
            for column, kind in PII_COLUMN_KINDS.get(table, {}).items()
        }
        if table is USERS:
            replacements["password_hash"] = F.lit(LOCKED_HASH)
        output_db = output_db.overwrite(table, db.read(table).withColumns(replacements))
    return output_db


def select_pii_values(db: Database) -> DataFrame:
    """Return the ``PII_COLUMN_KINDS`` columns of all user, session and log rows, with the lowest user id per email."""
    email_owners = db.users.groupBy("email").agg(F.min("id").alias("email_user_id"))
    tables = {
        USERS: db.users.join(email_owners, "email", "left"),
        SESSIONS: db.sessions,
        LOGIN_LOG: lookup(
            db.log.withColumnRenamed("email_tentative", "email"),
            email_owners,
            "email",
            "id",
        ),
    }
    output_cols = [
        "id",
        "utilisateur_id",
        "email",
        "nom",
        "prenom",
        "token",
        "adresse_ip",
        "user_agent",
        "email_user_id",
    ]
    combined = union_all(
        df.withColumn("table_name", F.lit(table.name)) for table, df in tables.items()
    )
    return combined.select("table_name", *output_cols)
