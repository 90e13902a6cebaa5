"""Threat detection jobs over the login log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gatewright.operators import linkage, threats, typos
from gatewright.sources.snapshots import read_snapshot


def brute_force_bursts(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = threats.BURST_GAP,
    min_failures: int = threats.MIN_FAILURES,
) -> DataFrame:
    """Detect bursts of failed login attempts against a single email."""
    return threats.detect_brute_force_bursts(
        read_snapshot(spark, data_dir).log, gap, min_failures
    )


def success_after_failures(
    spark: SparkSession, data_dir: str, min_failures: int = threats.MIN_FAILURES
) -> DataFrame:
    """Detect successful logins after many consecutive failures, which suggest a guessed password."""
    return threats.detect_success_after_failures(
        read_snapshot(spark, data_dir).log, min_failures
    )


def password_spray_sources(
    spark: SparkSession, data_dir: str, min_emails: int = threats.MIN_SPRAYED_EMAILS
) -> DataFrame:
    """Detect IP addresses that try many distinct emails within an hour, and list the accounts they accessed."""
    return threats.detect_password_spray_sources(
        read_snapshot(spark, data_dir).log, min_emails
    )


def new_device_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins where both the IP address and the user agent are new for the user."""
    return threats.detect_new_device_logins(read_snapshot(spark, data_dir).log)


def mistyped_email_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown login emails to existing accounts to distinguish typos from guessing."""
    snapshot = read_snapshot(spark, data_dir)
    return typos.match_mistyped_emails(snapshot.users, snapshot.log)


def linked_account_clusters(
    spark: SparkSession, data_dir: str, max_users: int = linkage.MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by shared login IP addresses."""
    return linkage.cluster_linked_accounts(
        read_snapshot(spark, data_dir).log, max_users
    )


def attack_exposure_hops(
    spark: SparkSession,
    data_dir: str,
    max_users: int = linkage.MAX_USERS_PER_ADDRESS,
    min_emails: int = threats.MIN_SPRAYED_EMAILS,
) -> DataFrame:
    """Find accounts to investigate by traversing account links from password-spraying IP addresses."""
    return linkage.compute_attack_exposure(
        read_snapshot(spark, data_dir).log, max_users, min_emails
    )
