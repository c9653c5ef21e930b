"""Entity resolution for people who may be enrolled under multiple respondent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, regexp_replace

from fieldgrade.cluster import checkpoint
from fieldgrade.operators.components import connected_components
from fieldgrade.operators.joins import join_lookup

PHONE_COLUMNS = ("resp_mobilenum_pl", "resp_mobilenum_2_pl")

# Require at least seven digits, and reject placeholders that repeat a single digit.
_VALID_PHONE_PATTERN = r"\A(?=\d{7})(\d)\1*+\d"


def identity_groups(consenting: DataFrame) -> DataFrame:
    """Group each form's respondents into connected components by shared phone number.

    Groups span projects and are identified by their smallest key. Respondents are linked only to
    the smallest key for each phone number, so the edge count is linear rather than quadratic when
    many share a number.
    """
    identified = consenting.where(col("respondent_key").isNotNull())
    normalized_phones = array(
        *(regexp_replace(phone_col, "[^0-9]", "") for phone_col in PHONE_COLUMNS)
    )
    phones = identified.select(
        "form",
        col("respondent_key").alias("node"),
        explode(normalized_phones).alias("phone"),
    )
    phones = checkpoint(
        phones.where(col("phone").rlike(_VALID_PHONE_PATTERN)).distinct()
    )
    shared_phones = (
        phones.groupBy("form", "phone")
        .agg(F.min("node").alias("other"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    components = connected_components(
        join_lookup(phones, shared_phones, ["form", "phone"], "inner"), ["form"]
    )
    components = components.withColumnsRenamed(
        {"node": "respondent_key", "root": "group_key"}
    )

    join_keys = ["form", "respondent_key"]
    memberships = join_lookup(
        identified.select(*join_keys).distinct(), components, join_keys
    )
    memberships = memberships.withColumn(
        "group_key", coalesce("group_key", "respondent_key")
    )
    group_sizes = components.groupBy("form", "group_key").agg(
        (count("*") + 1).alias("group_size")
    )
    return join_lookup(memberships, group_sizes, ["form", "group_key"]).fillna(
        1, ["group_size"]
    )
