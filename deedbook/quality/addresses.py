"""Entity resolution for addresses: map the variants of an address to a single home.

A false match between two homes creates a spurious repeat sale, which is worse than missing one. Spelling is therefore
standardised by rule, and a postcode is corrected only when the same address has exactly one better candidate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    md5,
    sequence,
    substr,
    transform,
    when,
)

from deedbook.functions.addresses import (
    normalize_text,
    standardize_flat,
    standardize_house,
    standardize_street,
)
from deedbook.functions.postcodes import compact_postcode, format_postcode
from deedbook.operators.homes import HOME_KEY
from deedbook.operators.joins import join_lookup
from deedbook.sources.scratch import checkpointed

RAW_ADDRESS_COLUMNS = ("postcode", "paon", "saon", "street", "town_city")

_ADDRESS_KEYS = ["town", "road", "house", "flat"]


def resolve_addresses(records: DataFrame, min_houses: int = 2) -> DataFrame:
    """Map each distinct raw address to its ``home_id`` and standard form. The join key is ``RAW_ADDRESS_COLUMNS``.

    A home is identified by postcode, house and flat or, without a usable postcode, by town, street, house and flat.
    ``resolution`` is 'postcode' or 'street' respectively, 'corrected_postcode' if the postcode was replaced,
    and 'unresolved', with a null id, if the address is too incomplete to identify a home.

    When an address has several postcodes, one is trusted if at least ``min_houses`` houses on the street use it and
    that count is over half that of the most common one. An untrusted postcode is replaced if exactly one trusted
    postcode is a single edit away or has it as a prefix.
    """
    addresses = checkpointed(_normalize_addresses(records))
    corrected = join_lookup(
        addresses,
        _find_postcode_corrections(addresses, min_houses),
        [*_ADDRESS_KEYS, "code"],
        "left",
    )

    postcode = coalesce("correction", "valid_postcode")
    resolution = (
        when(col("house") == "", "unresolved")
        .when(col("correction").isNotNull(), "corrected_postcode")
        .when(postcode.isNotNull(), "postcode")
        .when(_has_complete_address(), "street")
        .otherwise("unresolved")
    )
    location_key = coalesce(postcode, concat_ws("|", "town", "road"))
    home_id = when(
        resolution != "unresolved", md5(concat_ws("|", location_key, "house", "flat"))
    )
    return corrected.select(
        *RAW_ADDRESS_COLUMNS,
        "record_count",
        home_id.alias("home_id"),
        postcode.alias("home_postcode"),
        col("house").alias("home_paon"),
        col("flat").alias("home_saon"),
        resolution.alias("resolution"),
    )


def with_resolved_homes(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add ``home_id`` and the standardised address, keeping the original columns so that cleaning is unaffected."""
    return join_lookup(
        records,
        resolved.select(
            *RAW_ADDRESS_COLUMNS, "home_id", *(f"home_{column}" for column in HOME_KEY)
        ),
        RAW_ADDRESS_COLUMNS,
    )


def _normalize_addresses(records: DataFrame) -> DataFrame:
    source_columns = {
        "town": "town_city",
        "road": "street",
        "house": "paon",
        "flat": "saon",
    }
    return (
        records.groupBy(*RAW_ADDRESS_COLUMNS)
        .agg(count("*").alias("record_count"))
        .withColumn("code", coalesce(compact_postcode("postcode"), lit("")))
        .withColumns(
            {
                name: normalize_text(col(source))
                for name, source in source_columns.items()
            }
        )
        .withColumns(
            {
                "valid_postcode": format_postcode(col("code")),
                "road": standardize_street(col("road")),
                "house": standardize_house(col("house")),
                "flat": standardize_flat(col("flat")),
            }
        )
    )


def _has_complete_address() -> Column:
    return (col("town") != "") & (col("road") != "") & (col("house") != "")


def _find_conflicting_postcodes(addresses: DataFrame) -> DataFrame:
    """Return the postcodes of addresses that have more than one.

    ``houses`` counts the houses on the street that use the postcode, and is 0 if the postcode is invalid.
    """
    complete_addresses = addresses.filter(_has_complete_address()).select(
        *_ADDRESS_KEYS, "code", "valid_postcode"
    )
    conflict_keys = (
        complete_addresses.groupBy(*_ADDRESS_KEYS)
        .agg((F.min("code") < F.max("code")).alias("differ"))
        .filter("differ")
    )
    conflicts = checkpointed(
        join_lookup(
            complete_addresses, conflict_keys, _ADDRESS_KEYS, "left_semi"
        ).distinct()
    )

    join_keys = ["town", "road", "code"]
    house_counts = (
        join_lookup(
            complete_addresses,
            conflicts.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            count_distinct(when(isnotnull("valid_postcode"), col("house"))).alias(
                "houses"
            )
        )
    )
    return join_lookup(conflicts, house_counts, join_keys)


def _find_postcode_corrections(addresses: DataFrame, min_houses: int) -> DataFrame:
    """Return the ``correction`` for each untrusted ``code`` that has exactly one candidate at its address.

    Postcodes are joined on shared match patterns. Each pattern is aggregated to its min and max trusted postcode before
    the join, which is enough to detect ambiguity and avoids a pairwise join for addresses with many postcodes.
    """
    conflicts = _find_conflicting_postcodes(addresses)
    max_counts = conflicts.groupBy(*_ADDRESS_KEYS).agg(
        F.max("houses").alias("most_houses")
    )
    scored = join_lookup(conflicts, max_counts, _ADDRESS_KEYS)
    is_trusted = (col("houses") >= min_houses) & (
        2 * col("houses") > col("most_houses")
    )
    trusted = scored.filter(is_trusted)
    untrusted = scored.filter(~is_trusted)

    code = col("code")
    candidates = (
        trusted.withColumn(
            "pattern",
            explode(concat(_single_edit_patterns(code), _prefix_patterns(code))),
        )
        .groupBy(*_ADDRESS_KEYS, "pattern")
        .agg(
            F.min("valid_postcode").alias("least"),
            F.max("valid_postcode").alias("greatest"),
        )
    )
    # Treat values without a digit, such as 'UNKNOWN', as blank.
    prefix_pattern = concat(when(code.rlike("[0-9]"), code).otherwise(""), lit("*"))
    edit_patterns = when(
        F.length(code).between(4, 8), _single_edit_patterns(code)
    ).otherwise(array())
    return (
        untrusted.withColumn(
            "pattern", explode(array_append(edit_patterns, prefix_pattern))
        )
        .join(candidates, [*_ADDRESS_KEYS, "pattern"])
        .groupBy(*_ADDRESS_KEYS, "code")
        .agg(
            when(F.min("least") == F.max("greatest"), F.min("least")).alias(
                "correction"
            )
        )
        .filter(col("correction").isNotNull())
    )


def _prefix_patterns(code: Column) -> Column:
    """Return a match pattern for every prefix of the postcode, including the empty prefix."""
    return transform(
        sequence(lit(0), F.length(code)),
        lambda length: concat(left(code, length), lit("*")),
    )


def _single_edit_patterns(code: Column) -> Column:
    """Return patterns shared by postcodes one substitution, insertion, deletion or adjacent transposition apart."""

    def patterns_at(index: Column) -> Column:
        prefix = left(code, index)
        char = substr(code, index + 1, lit(1))
        suffix = substr(code, index + 2)
        pair = char, left(suffix, lit(1))
        return array(
            concat(prefix, lit("?"), suffix),
            concat(prefix, lit("?"), char, suffix),
            concat(
                prefix, least(*pair), lit("~"), greatest(*pair), substr(suffix, lit(2))
            ),
        )

    return flatten(transform(sequence(lit(0), F.length(code)), patterns_at))
