"""Connected components of member graphs. A cluster's id is its lowest member id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, count, explode, expr, lit

from rotaledger.functions.text import normalize_name, normalize_phone
from rotaledger.ledger.roster import get_holder_members
from rotaledger.ledger.terms import IS_ACTIVE
from rotaledger.operators.components import connected_components
from rotaledger.operators.joins import lookup
from rotaledger.sources.tables import Source, Tables

_MEMBER_CLUSTER_COLUMNS = (
    "node AS member_id",
    "component AS cluster_id",
    "size AS member_count",
)


def transfer_network_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster members connected by ticket transfers and count the transfers in each cluster."""
    tables = Tables(spark, source)
    edges = (
        tables.transfers.filter(IS_ACTIVE)
        .join(get_holder_members(tables), "holder_id")
        .filter("member_id != newmember_id")
    )
    members = connected_components(edges, "member_id", "newmember_id").selectExpr(
        *_MEMBER_CLUSTER_COLUMNS
    )
    transfer_counts = (
        edges.groupBy("member_id")
        .count()
        .join(members, "member_id")
        .groupBy("cluster_id")
        .agg(F.sum("count").alias("transfer_count"))
    )
    members_with_counts = lookup(members, transfer_counts, ["cluster_id"], "inner")
    return members_with_counts.select(*members.columns, "transfer_count")


def duplicate_member_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster member records that likely belong to the same person or household.

    Records match on a valid normalized phone number, or on area and name, ignoring case and
    whitespace. Each record is linked only to the lowest member id with the same match key, which
    gives the same clusters as linking every pair.
    """
    phone_key = concat(lit("phone "), normalize_phone("mapped_phone"))
    name_key = concat(
        expr("concat('area ', area_id, ' ')"), normalize_name("member_name")
    )
    match_key = explode(array(phone_key, name_key)).alias("key")
    member_keys = (
        Tables(spark, source)
        .members.select("member_id", match_key)
        .filter("key IS NOT NULL")
    )
    duplicate_keys = (
        member_keys.groupBy("key")
        .agg(F.min("member_id").alias("first_id"), count("*").alias("records"))
        .filter("records > 1")
    )
    edges = lookup(member_keys, duplicate_keys, ["key"], "inner")
    return connected_components(edges, "member_id", "first_id").selectExpr(
        *_MEMBER_CLUSTER_COLUMNS
    )
