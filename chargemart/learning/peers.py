"""Find related hospitals by case-mix similarity or by shared phone numbers and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    when,
)

from chargemart.functions.labels import place_name
from chargemart.operators.components import connected_components
from chargemart.operators.joins import join_lookup
from chargemart.operators.neighbours import nearest_neighbours
from chargemart.session import checkpoint
from chargemart.warehouse.clean import PAIR_KEY

_PHONE_DIGITS = 10


def case_mix_peers(prices: DataFrame, num_peers: int = 5) -> DataFrame:
    """For each hospital in a cleaned run, find the hospitals with the most similar distribution of discharges by DRG.

    Cosine similarities are exact, but the nearest-neighbour search is approximate: for nearly every hospital, the
    total similarity of its peers is at least 90% of the optimum.
    """
    cases = (
        prices.filter("total_discharges > 0")
        .select(*PAIR_KEY, "total_discharges")
        .toDF("id", "dimension", "weight")
    )
    neighbours = nearest_neighbours(cases, num_peers)
    column_mapping = {
        "id": "provider_ccn",
        "neighbour": "peer_ccn",
        "rank": "peer_rank",
    }
    return neighbours.select(*column_mapping, "similarity").withColumnsRenamed(
        column_mapping
    )


def _extract_contacts(raw_hospitals: DataFrame) -> DataFrame:
    """Return each facility's distinct phone numbers and addresses across all runs.

    Every facility also gets a row with a null ``contact``, so that facilities without contacts are not dropped.
    """
    digits = regexp_replace("telephone_number", "[^0-9]", "")
    is_valid_phone = (length(digits) == _PHONE_DIGITS) & (digits != "0" * _PHONE_DIGITS)
    phone_key = when(is_valid_phone, concat(lit("phone "), digits))
    # Length-prefix the ZIP code so that the key is unambiguous, whatever characters it and the street contain.
    zip_code = place_name(col("zip_code"))
    address_key = concat(
        length(zip_code).cast("string"), lit(" "), zip_code, place_name(col("address"))
    )
    return (
        raw_hospitals.filter("facility_id IS NOT NULL")
        .select(
            "facility_id",
            explode(array(phone_key, address_key, lit(None))).alias("contact"),
        )
        .distinct()
    )


def linked_facilities(raw_hospitals: DataFrame) -> DataFrame:
    """Group facilities into connected components by shared contacts; return each with its group's minimum id and size.

    Facilities that share a contact are each linked to the one with the minimum id, rather than pairwise.
    """
    contacts = checkpoint(_extract_contacts(raw_hospitals))
    shared_contacts = (
        contacts.filter("contact IS NOT NULL")
        .groupBy("contact")
        .agg(F.min("facility_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(contacts, shared_contacts, ["contact"])
    non_root_members = connected_components(edges, "facility_id", "first_holder").toDF(
        "facility_id", "group_id"
    )
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        contacts.filter("contact IS NULL")
        .join(non_root_members, "facility_id", "left")
        .withColumn("group_id", coalesce("group_id", "facility_id"))
    )
    members_with_size = join_lookup(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
    return members_with_size.select("facility_id", "group_id", "group_size")
