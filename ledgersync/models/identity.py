"""Entity resolution for client records that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    split,
    struct,
    substr,
    xxhash64,
)

from ledgersync.functions.contacts import (
    digits,
    email_key,
    is_placeholder,
    name_key,
    tax_key,
)
from ledgersync.operators.components import connected_components, link_by_shared_key
from ledgersync.operators.lookup import skew_aware_join
from ledgersync.storage.scratch import materialize

# Shorter phone numbers and names are too ambiguous for fuzzy matching and must match exactly.
MIN_PHONE_DIGITS = 8
MIN_NAME_LETTERS = 4
# Matches the start of a free-text remark appended to a name.
_REMARK_PATTERN = r"[,;(\\\n]|\s\w+:"


def resolve_identities(clients: DataFrame) -> DataFrame:
    """Assign each client id to a group of ids transitively linked by shared tax ids or emails."""
    components = connected_components(
        link_by_shared_key(_extract_exact_match_keys(clients), "client_id", ["key"])
    )
    member_counts = components.groupBy(col("root").alias("group_id")).count()
    client_ids = (
        clients.select("client_id").filter(col("client_id").isNotNull()).distinct()
    )
    client_groups = client_ids.join(
        components, col("client_id") == col("node"), "left"
    ).select("client_id", coalesce("root", "client_id").alias("group_id"))
    group_size = coalesce("count", lit(0)) + 1
    return skew_aware_join(client_groups, member_counts, ["group_id"]).select(
        *client_groups.columns, group_size.alias("group_size")
    )


def find_fuzzy_duplicates(clients: DataFrame) -> DataFrame:
    """Find likely duplicates of a lower client id that share no tax id or email with it.

    Two records match if their names are equal after deleting at most one letter from each, and
    their phone numbers after deleting at most one digit from each. This covers a deletion,
    insertion, substitution or transposition. Records are blocked on these deletion variants and
    paired only with the lowest id in each block, so common names and placeholder phone numbers
    never cause an all-pairs comparison. Names are matched both with and without a trailing remark,
    and every number in a phone field is considered.
    """
    name_variants = array_distinct(
        array("client_name", split("client_name", _REMARK_PATTERN, 2)[0])
    )
    names = clients.withColumn("client_name", explode(name_variants))
    phones = names.withColumn("phone", explode(split("phone", "[/,;]")))
    phone = digits("phone")
    name = name_key("client_name")
    profiles = phones.select(
        "client_id", name.alias("name"), phone.alias("phone")
    ).filter(
        col("client_id").isNotNull()
        & (col("name") != "")
        & ~is_placeholder(col("phone"))
    )
    profiles = materialize(profiles.distinct(), "profiles")
    blocking_columns = ["name_spelling", "phone_spelling"]
    keyed_profiles = profiles
    for column, min_length in (("name", MIN_NAME_LETTERS), ("phone", MIN_PHONE_DIGITS)):
        blocking_keys = _build_blocking_keys(profiles, column, min_length)
        keyed_profiles = skew_aware_join(
            keyed_profiles, blocking_keys, [column], "inner"
        )
    keyed_profiles = materialize(keyed_profiles, "spellings")
    first_per_block = keyed_profiles.groupBy(*blocking_columns).agg(
        F.min(struct(*profiles.columns)).alias("first")
    )
    match_details = struct(
        levenshtein("name", "first.name").alias("name_edits"),
        levenshtein("phone", "first.phone").alias("phone_edits"),
        "name",
        col("first.name").alias("earlier_name"),
        "phone",
        col("first.phone").alias("earlier_phone"),
    )
    fuzzy_matches = (
        skew_aware_join(keyed_profiles, first_per_block, blocking_columns, "inner")
        .filter(col("client_id") != col("first.client_id"))
        .groupBy("client_id", col("first.client_id").alias("earlier_client_id"))
        .agg(F.min(match_details).alias("closest"))
    )
    pair_columns = ["client_id", "earlier_client_id"]
    fuzzy_matches = materialize(
        fuzzy_matches.select(*pair_columns, "closest.*"), "alike"
    )
    exact_keys = _extract_exact_match_keys(clients)
    earlier_keys = exact_keys.withColumnRenamed(*pair_columns)
    exact_matches = fuzzy_matches.join(exact_keys, "client_id").join(
        earlier_keys, earlier_keys.columns, "semi"
    )
    return fuzzy_matches.join(exact_matches.select(*pair_columns), pair_columns, "anti")


def _extract_exact_match_keys(clients: DataFrame) -> DataFrame:
    """Return usable tax ids and emails in one ``key`` column; ``@`` distinguishes the two types."""
    keys = clients.select(
        "client_id", explode(array(tax_key(), email_key())).alias("key")
    )
    return keys.dropna()


def _build_blocking_keys(
    profiles: DataFrame, column: str, min_length: int
) -> DataFrame:
    """Hash each value and any single-character deletion variants it shares with another value.

    Values shorter than ``min_length`` get one hash in a separate namespace, so they only match exactly.
    """
    value = col(column)
    key_column = f"{column}_spelling"
    position = col("left_out")
    meets_min_length = length(value) >= min_length
    deletion_variant = concat(left(value, position - 1), substr(value, position + 1))
    variant_keys = (
        profiles.select(column)
        .filter(meets_min_length)
        .distinct()
        .withColumn("left_out", explode(sequence(lit(0), length(value))))
        .select(column, xxhash64(deletion_variant, meets_min_length).alias(key_column))
    )
    values_by_key = variant_keys.select(
        key_column, xxhash64(value).alias("owner")
    ).groupBy(key_column)
    shared_keys = values_by_key.agg(
        (F.min("owner") != F.max("owner")).alias("is_shared")
    ).filter("is_shared")
    full_value_keys = profiles.select(
        column, xxhash64(value, meets_min_length).alias(key_column)
    )
    return full_value_keys.unionByName(
        skew_aware_join(variant_keys, shared_keys, [key_column], "semi")
    ).distinct()
