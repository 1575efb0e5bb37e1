"""String column functions for JSON values, prices, URLs and email addresses."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkeeper.operators.columns import let

# Matches a number with optional sign, decimal point and exponent, allowing surrounding Unicode whitespace.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
_AUTHORITY_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(value: Column | str) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    return F.coalesce(to_column(value).cast("string"), F.lit(""))


def get_json_string(document: Column | str, path: str) -> Column:
    """Extract the JSON string at ``path``. Return null for invalid JSON or a missing or non-string value."""
    # Variants expose the type but reject duplicate keys, which ``from_json`` accepts, so only the leaf is a variant.
    schema = "variant"
    for key in reversed(path.split(".")):
        schema = f"struct<`{key}` {schema}>"
    value = reduce(getitem, path.split("."), F.from_json(document, schema))
    return let(
        value,
        lambda variant: F.when(
            F.schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )


def parse_price(text: Column | str) -> Column:
    """Parse a price as a double. Return null if it contains thousands separators, a decimal comma or words."""
    return F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def url_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or '' if the URL has no scheme."""
    host_and_port = F.substring_index(
        F.regexp_extract(url, _AUTHORITY_PATTERN, 1), "@", -1
    )
    return F.lower(F.regexp_replace(host_and_port, r":[0-9]*\z", ""))


def in_domain(host: Column | str, domain: str) -> Column:
    """Check whether a host is ``domain`` or one of its subdomains."""
    return F.concat(F.lit("."), host).endswith(f".{domain.lower()}")


def has_scheme(url: Column | str) -> Column:
    """Check whether a URL is absolute, meaning it starts with an alphabetic scheme and '://'."""
    return to_column(url).rlike(r"\A[A-Za-z]+://")


def without_query(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def first_address(recipients: Column | str) -> Column:
    """Return the first address in a '|'-delimited list, trimmed and lowercased, or null if it is empty."""
    return F.nullif(F.lower(F.trim(F.substring_index(recipients, "|", 1))), F.lit(""))


def address_domain(address: Column | str) -> Column:
    """Return the domain after the last '@' in an email address, or null if there is no '@'."""
    return F.when(to_column(address).contains("@"), F.substring_index(address, "@", -1))
