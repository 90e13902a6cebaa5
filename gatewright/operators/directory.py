"""User directory queries: profiles, pagination, role membership and JSON export."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.database import Database
from gatewright.functions.documents import empty_array_if_null, to_json_document
from gatewright.functions.text import ascii_lower
from gatewright.operators.access import collect_permission_lists, get_users_and_links
from gatewright.plans.joins import lookup, lookup_catalog
from gatewright.plans.ordered import (
    RunningSum,
    find_nth_smallest,
    with_running_aggregates,
)
from gatewright.plans.staging import materialize
from gatewright.schema import USER_ROLES, USERS

PROFILE_COLUMNS = ["id", "email", "nom", "prenom", "actif", "date_creation", "roles"]
DETAIL_COLUMNS = [
    "id",
    "email",
    "nom",
    "prenom",
    "actif",
    "date_creation",
    "date_modification",
    "roles",
]
FIRST_PAGE = 1
PAGE_LIMIT = 10


def get_user_details(db: Database, ids: DataFrame | None = None) -> DataFrame:
    """Return users with their roles and without their password hash, optionally filtered to ``ids``."""
    users, links = get_users_and_links(db, ids)
    role_names = db.roles.select(F.col("id").alias("role_id"), "nom")
    roles = (
        lookup_catalog(links, role_names, "role_id", "utilisateur_id")
        .groupBy(F.col("utilisateur_id").alias("id"))
        .agg(F.sort_array(F.collect_list("nom")).alias("roles"))
    )
    return (
        users.join(roles, "id", "left")
        .withColumn("roles", empty_array_if_null("roles"))
        .select(DETAIL_COLUMNS)
    )


def user_profiles(db: Database, ids: DataFrame | None = None) -> DataFrame:
    """Return ``get_user_details`` without the modification timestamp."""
    return get_user_details(db, ids).select(PROFILE_COLUMNS)


def build_user_documents(db: Database) -> DataFrame:
    """Build one nested JSON ``document`` per user, including their roles and permissions."""
    document = to_json_document(F.struct(*DETAIL_COLUMNS).alias("user"), "permissions")
    return (
        get_user_details(db)
        .join(collect_permission_lists(db), "id")
        .select("id", document.alias("document"))
    )


def find_users(db: Database, emails: DataFrame) -> DataFrame:
    """Look up each distinct ``email`` by exact match (case- and whitespace-sensitive)."""
    return (
        emails.select("email")
        .distinct()
        .join(db.users.filter(db.seeking(USERS, "email", emails)), "email", "left")
        .select(
            "email",
            F.col("id").isNotNull().alias("found"),
            "id",
            "nom",
            "prenom",
            "actif",
        )
    )


def assign_user_positions(db: Database) -> DataFrame:
    """Return each user ``id`` with its zero-based ``position`` in id order."""
    return with_running_aggregates(
        db.users.select("id"), [], ["id"], position=RunningSum(F.lit(1))
    )


def list_users(
    db: Database, page: int | None = None, limit: int | None = None
) -> DataFrame:
    """Return one page of profiles ordered by id. The id bounds are found by counting to avoid a full table sort."""
    page, limit = _resolve_pagination(page, limit)
    start_id, end_id = (
        find_nth_smallest(db.users, "id", offset)
        for offset in ((page - 1) * limit, page * limit)
    )

    def is_on_page(column: str) -> Column:
        return (F.col(column) >= F.lit(start_id)) & F.coalesce(
            F.col(column) < F.lit(end_id), F.lit(True)
        )

    db = db.overwrite(USERS, db.users.filter(is_on_page("id")))
    return user_profiles(
        db.overwrite(USER_ROLES, db.role_links.filter(is_on_page("utilisateur_id")))
    ).orderBy("id")


def get_page_info(
    db: Database, page: int | None = None, limit: int | None = None
) -> DataFrame:
    """Return pagination metadata with the total user and page counts. Inactive users are included."""
    page, limit = _resolve_pagination(page, limit)
    return db.users.agg(F.count("*").alias("total")).select(
        F.lit(page).cast("bigint").alias("page"),
        F.lit(limit).cast("bigint").alias("page_limit"),
        "total",
        page_count(F.col("total"), F.lit(limit)).alias("total_pages"),
    )


def page_count(total: Column, limit: Column) -> Column:
    return F.call_function("div", total + limit - 1, limit)


def count_users_per_role(db: Database) -> DataFrame:
    """Count users per role, in descending order. User-role links are unique, so no distinct count is needed."""
    member_counts = db.role_links.groupBy(F.col("role_id").alias("id")).count()
    return (
        db.roles.join(member_counts, "id", "left")
        .select(
            F.col("nom").alias("role"),
            F.coalesce("count", F.lit(0)).alias("nombre_utilisateurs"),
        )
        .orderBy(F.desc("nombre_utilisateurs"), "role")
    )


def users_with_all_roles(db: Database, role_names: Iterable[str]) -> DataFrame:
    """Return users who have all the given roles. The ``roles`` column lists only the requested roles."""
    required_roles = sorted(set(role_names))
    roles = db.roles.filter(F.col("nom").isin(required_roles)).select(
        F.col("id").alias("role_id"), "nom"
    )
    matching_users = (
        lookup_catalog(db.role_links, roles, "role_id", "utilisateur_id")
        .groupBy(F.col("utilisateur_id").alias("id"))
        .agg(F.sort_array(F.collect_set("nom")).alias("roles"))
        .filter(F.size("roles") == len(required_roles))
    )
    return db.users.join(matching_users, "id").select("id", "email", "roles")


def find_case_variant_accounts(users: DataFrame) -> DataFrame:
    """Find accounts whose emails differ only in ASCII case, with each group's size and oldest account id."""
    accounts = users.withColumn("folded_email", ascii_lower("email"))
    creation_order = F.struct(F.col("date_creation").isNull(), "date_creation", "id")
    duplicate_groups = materialize(
        accounts.groupBy("folded_email")
        .agg(
            F.count("*").alias("accounts"),
            F.min_by("id", creation_order).alias("oldest_id"),
        )
        .filter(F.col("accounts") > 1)
    )
    variants = lookup(accounts, duplicate_groups, "folded_email", "id", "inner")
    return variants.select("id", "email", "folded_email", "accounts", "oldest_id")


def _resolve_pagination(page: int | None, limit: int | None) -> tuple[int, int]:
    page = page or FIRST_PAGE
    limit = limit or PAGE_LIMIT
    if page < 0 or limit < 0:
        raise ValueError("page and limit must not be negative.")
    return page, limit
