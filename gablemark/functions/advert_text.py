"""Parse prices, sizes, room counts, property types and postal codes from Dutch advert text."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit suffixes, in order of precedence.
SIZE_UNITS = ("m²", "m2", "vierkante meter")
ROOM_UNITS = ("kamer", "room", "slaapkamer")

# Keywords for each property type, in order of precedence.
PROPERTY_TYPE_WORDS = {
    "apartment": ("appartement", "flat", "studio"),
    "house": ("woning", "huis", "villa", "bungalow"),
    "penthouse": ("penthouse",),
}

# A standalone Dutch postal code: four digits and two letters.
POSTAL_CODE = r"(?U)(?<![\p{L}\p{N}_])([0-9]{4}\s*[A-Za-z]{2})(?![\p{L}\p{N}_])"

# Unicode whitespace characters.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def extract_first_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null."""
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def parse_int(text: Column) -> Column:
    """Parse a digits-only string as an int. Return null for other input or on overflow."""
    return extract_first_match(text, r"\A([0-9]+)\z").try_cast("int")


def parse_price(text: Column) -> Column:
    """The amount in a price such as '€ 425.000 k.k.', '€ 425.000,50' or 'EUR 425,000'; null without digits.

    Dots never mark decimals. A comma does if it is the only one and at most two digits follow it.
    """
    digits_and_commas = F.regexp_replace(text, "[^0-9,]", "")
    with_decimal_point = F.regexp_replace(
        digits_and_commas, "^([0-9]*),([0-9]{0,2})$", "$1.$2"
    )
    return F.replace(with_decimal_point, F.lit(",")).try_cast("double")


def parse_bare_price(text: Column) -> Column:
    """Parse a plain amount, matching the original scraper. A suffix such as 'k.k.' or 'v.o.n.' yields null."""
    number = strip(F.translate(text, ",.€", "."))
    return extract_first_match(number, r"\A([0-9]*\.?[0-9]*)\z").try_cast("double")


def parse_measure(text: Column, units: Sequence[str]) -> Column:
    """Extract the first number followed by a unit, trying `units` in order. Return null if it is not a valid int."""
    text = F.lower(text)

    def extract_number_before(unit: str) -> Column:
        # The substring check is much faster than the regex and rules out most texts.
        pattern = rf"(?U)([0-9](?<![0-9]{{2}})[0-9]*+)\s*+\Q{unit}\E"
        return F.when(text.contains(unit), extract_first_match(text, pattern))

    return F.coalesce(*map(extract_number_before, units)).try_cast("int")


def parse_property_type(text: Column) -> Column:
    """Return the first property type with a keyword in the text, including inside compounds such as 'herenhuis'."""
    text = F.lower(text)
    matches = (
        F.when(reduce(or_, map(text.contains, words)), name)
        for name, words in PROPERTY_TYPE_WORDS.items()
    )
    return F.coalesce(*matches, F.lit("unknown"))


def parse_postal_code(address: Column) -> Column:
    return F.replace(extract_first_match(address, POSTAL_CODE), F.lit(" "))


def parse_advert_id(url: Column) -> Column:
    """Extract the first all-digit path segment from the URL."""
    return extract_first_match(url, "/([0-9]+)/")
