"""Link accounts that log in from the same IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewright.functions.log_events import is_login
from gatewright.operators.threats import MIN_SPRAYED_EMAILS, detect_password_spray_hours
from gatewright.plans.graph import connected_components, find_nearest_sources
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import top_n_per_key
from gatewright.plans.staging import materialize

MAX_USERS_PER_ADDRESS = 20


def find_private_addresses(
    log: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Return distinct (IP address, user) login pairs, with each address's number of ``users`` and ``lowest_user``.

    An address with more than ``max_users`` is excluded as a shared gateway, which is no evidence that its users are
    related. ``max_users + 1`` users are enough to detect a gateway, so its remaining users are never collected.
    """
    logins = log.filter(is_login() & F.col("adresse_ip").isNotNull()).select(
        "adresse_ip", "utilisateur_id"
    )
    ip_window = Window.partitionBy("adresse_ip")
    return (
        top_n_per_key(
            logins.distinct(), ["adresse_ip"], ["utilisateur_id"], max_users + 1
        )
        .select(
            "adresse_ip",
            "utilisateur_id",
            F.count("*").over(ip_window).alias("users"),
            F.min("utilisateur_id").over(ip_window).alias("lowest_user"),
        )
        .filter(F.col("users") <= max_users)
    )


def cluster_linked_accounts(
    log: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Cluster users transitively connected by shared IP addresses. A cluster's id is its lowest user id.

    Linking each user of an address to that address's lowest user id connects them all with one edge per user.
    """
    edges = (
        find_private_addresses(log, max_users)
        .select("utilisateur_id", "lowest_user")
        .toDF("node", "neighbour")
    )
    clusters = connected_components(edges).toDF("utilisateur_id", "cluster_id")
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        log.filter(is_login())
        .select("utilisateur_id")
        .distinct()
        .join(
            lookup(clusters, cluster_sizes, "cluster_id", "utilisateur_id"),
            "utilisateur_id",
            "left",
        )
        .select(
            "utilisateur_id",
            F.coalesce("cluster_id", "utilisateur_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def compute_attack_exposure(
    log: DataFrame,
    max_users: int = MAX_USERS_PER_ADDRESS,
    min_emails: int = MIN_SPRAYED_EMAILS,
) -> DataFrame:
    """Return the users reachable from a password-spraying IP address through shared addresses, with hop counts."""
    user_ips = materialize(find_private_addresses(log, max_users))
    spray_ips = (
        detect_password_spray_hours(log, min_emails).select("adresse_ip").distinct()
    )
    seeds = (
        user_ips.join(spray_ips, "adresse_ip")
        .select("utilisateur_id", "adresse_ip")
        .toDF("node", "source")
    )
    edges = (
        user_ips.filter(F.col("users") > 1)
        .select("utilisateur_id", "adresse_ip")
        .toDF("node", "via")
    )
    reachable = find_nearest_sources(edges, seeds)
    return reachable.select(
        F.col("node").alias("utilisateur_id"),
        "hops",
        F.col("source").alias("source_ip"),
    )
