"""Jobs that list, find and export users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewright.operators import access, directory
from gatewright.sources.files import resolve_output_dir
from gatewright.sources.snapshots import read_snapshot


def user_profiles(
    spark: SparkSession, data_dir: str, user_ids: tuple[int, ...] | None = None
) -> DataFrame:
    """Return users with all their role names, optionally filtered by ``user_ids``."""
    return directory.user_profiles(
        access.filter_by_user_ids(read_snapshot(spark, data_dir), user_ids)
    )


def permission_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's permission names, sorted by resource and action."""
    user_permissions = access.collect_permission_lists(read_snapshot(spark, data_dir))
    return user_permissions.select(
        F.col("id").alias("utilisateur_id"),
        F.col("permissions.nom").alias("permissions"),
    )


def list_users(
    spark: SparkSession,
    data_dir: str,
    page: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of user profiles ordered by id, defaulting to the first ten."""
    return directory.list_users(read_snapshot(spark, data_dir), page, limit)


def page_info(
    spark: SparkSession,
    data_dir: str,
    page: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the total user count and the page count for the given page size."""
    return directory.get_page_info(read_snapshot(spark, data_dir), page, limit)


def find_users(
    spark: SparkSession, data_dir: str, emails: tuple[str, ...] | None = None
) -> DataFrame:
    """Look up current accounts by exact email match. ``emails`` defaults to every email in the login log."""
    db = read_snapshot(spark, data_dir)
    if emails is None:
        return directory.find_users(
            db, db.log.select(F.col("email_tentative").alias("email"))
        )
    emails_df = spark.range(1).select(
        F.explode(F.lit(list(emails)).cast("array<string>")).alias("email")
    )
    return directory.find_users(db, emails_df)


def users_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each role, sorted by descending count."""
    return directory.count_users_per_role(read_snapshot(spark, data_dir))


def users_with_all_roles(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = ("admin", "moderator")
) -> DataFrame:
    """Return the users who have all of the given roles."""
    return directory.users_with_all_roles(read_snapshot(spark, data_dir), roles)


def case_variant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose emails differ only in case, which the service treats as distinct users."""
    return directory.find_case_variant_accounts(read_snapshot(spark, data_dir).users)


def export_user_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export users to ``documents`` as JSON Lines, one nested document per user with roles and permissions."""
    output_path = f"{resolve_output_dir(spark, out_dir)}/documents"
    directory.build_user_documents(read_snapshot(spark, data_dir)).select(
        "document"
    ).write.text(output_path)
    documents = spark.read.text(output_path).toDF("document")
    return documents.select(
        F.get_json_object("document", "$.user.id").cast("bigint").alias("id"),
        "document",
    )
