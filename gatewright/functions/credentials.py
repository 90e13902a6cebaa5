"""Password hashing and session token generation.

The built-in scheme stores a salt, ``$``, and the hex SHA-256 of salt plus password. Deployments that use a
slow hash function supply their own ``PasswordHasher`` and ``PasswordVerifier``, usually as pandas UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PasswordHasher = Callable[[Column, Column], Column]
PasswordVerifier = Callable[[Column, Column], Column]


def hash_password(password: Column, salt: Column) -> Column:
    """Return the salted password hash in ``<salt>$<digest>`` format."""
    return F.concat(salt, F.lit("$"), F.sha2(F.concat(salt, password), 256))


def password_matches(password: Column, stored_hash: Column) -> Column:
    """Check whether the password, hashed with the stored salt, matches ``stored_hash``."""
    return (
        hash_password(password, F.substring_index(stored_hash, "$", 1)) == stored_hash
    )


def random_secret() -> Column:
    """Generate a UUID per row using the JVM's cryptographically secure random generator.

    Spark's built-in ``uuid()`` is seeded and therefore predictable. This expression returns a different value
    on every evaluation, so materialize the result before reusing it.
    """
    return F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
