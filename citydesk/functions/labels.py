"""Normalization and formatting of addresses, neighborhoods and other city record labels."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    to_date,
    try_element_at,
    upper,
    when,
)

from citydesk.functions.text import (
    NOT_AVAILABLE,
    empty_as_null,
    normalize_key,
    fill_null,
    strip,
    title_case,
)

# Street suffixes displayed in uppercase on maps.
STREET_SUFFIXES = ("St", "Ave", "Blvd", "Rd", "Dr", "Ln", "Ct", "Pl", "Hwy")


def _extract_street(address: Column | str) -> Column:
    return strip(substring_index(address, ",", 1))


def has_street(address: Column | str) -> Column:
    """Check whether the address has a street part; much cheaper than filtering on `address_key`."""
    return rlike(address, lit(r"\A\p{IsWhite_Space}*+[^,]"))


def address_key(address: Column | str) -> Column:
    """Normalize the street part of an address to a trimmed, uppercase key."""
    return upper(_extract_street(address))


def short_address(address: Column | str, whole_word: bool = True) -> Column:
    """Format the street part in title case with an uppercase suffix, e.g. `9 Stockton ST`.

    If `whole_word` is false, suffixes also match at the start of longer words, reproducing the
    `9 STockton ST` of legacy maps.
    """
    street = title_case(_extract_street(address))
    if whole_word:
        # The street part has no commas, so use one as a sentinel to prevent partial-word matches.
        partial_match_pattern = (
            rf" (?=(?:{'|'.join(STREET_SUFFIXES)})[\p{{L}}\p{{Nd}}])"
        )
        street = regexp_replace(street, partial_match_pattern, " ,")
    for suffix in STREET_SUFFIXES:
        street = replace(street, lit(f" {suffix}"), lit(f" {suffix.upper()}"))
    return replace(street, lit(","))


def compose_address(*parts: Column | str) -> Column:
    """Join number, street and suffix, skipping missing parts; `Address Unknown` without any."""
    cleaned_parts = [nullif(part, lit(NOT_AVAILABLE)) for part in parts]
    address = concat_ws(" ", *cleaned_parts)
    return when(isnull(coalesce(*cleaned_parts)), "Address Unknown").otherwise(address)


def neighborhood_key(neighborhood: Column | str) -> Column:
    """Normalize a neighborhood to a trimmed, lowercase key, or `n/a` if null or blank."""
    return fill_null(empty_as_null(normalize_key(neighborhood)), "n/a")


def business_activity(
    business_start: Column | str, location_start: Column | str
) -> Column:
    """Classify a location as a new business or a relocation by comparing start dates."""
    business_date = to_date(business_start)
    location_date = to_date(location_start)
    return (
        when(business_date == location_date, "New Business")
        .when(business_date < location_date, "Business Relocation")
        .otherwise("Unknown")
    )


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a small static mapping, returning null if not found."""
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)
