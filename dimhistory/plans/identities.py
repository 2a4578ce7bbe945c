"""Identity resolution queries for accounts that may belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimhistory.analysis import identity, lookalikes
from dimhistory.plans.common import create_store
from dimhistory.sources.tables import read_table, read_tables
from dimhistory.users import IMAGE_COLUMNS, USERS
from dimhistory.versioning.staging import filter_valid_rows
from dimhistory.workspace import scratch_scope


def read_all_user_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the user row images in the log and the dimension."""
    log, dimension = read_tables(spark, data_dir, "user_log", "user_dim")
    return log.select(*IMAGE_COLUMNS).union(dimension.select(*IMAGE_COLUMNS))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked, directly or transitively, by any email address they ever shared."""
    return identity.identity_clusters(read_all_user_images(spark, data_dir))


def golden_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one history per person and store it together with the account-to-person mapping."""
    valid_rows = filter_valid_rows(read_table(spark, data_dir, "user_log"), USERS)
    store = create_store(spark, "persons")
    with scratch_scope(spark), store.transaction():
        clusters = identity.identity_clusters(valid_rows)
        person_id = col("cluster_id").alias("person_id")
        person_mapping = store.replace("persons", clusters.select("user_id", person_id))
        return store.replace(
            "person_history", identity.person_history(valid_rows, person_mapping)
        )


def email_concurrent_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the email addresses that belonged to multiple users at the same time."""
    return identity.find_concurrent_email_holders(
        read_table(spark, data_dir, "user_dim")
    )


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current users with the same birthday and a fuzzy match on name."""
    return lookalikes.find_similar_pairs(read_table(spark, data_dir, "user_dim"))
