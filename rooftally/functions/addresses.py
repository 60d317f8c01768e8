"""Parse and standardize Russian street addresses.

The same address appears in many formats: ``ул. Лесная, д. 5а``, ``улица Лесная, дом 5А``,
``Лесная ул., 5а`` or ``УЛ.ЛЕСНАЯ Д.5А``. All parse to the same components and canonical form.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    initcap,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    try_element_at,
    upper,
    when,
)

# Maps each street type's standard abbreviation to its spellings (without the trailing period).
STREET_TYPES = {
    "ул.": ("улица", "ул"),
    "пер.": ("переулок", "пер"),
    "пр-кт": ("проспект", "просп", "пр-кт", "пр-т"),
    "б-р": ("бульвар", "бул", "б-р"),
    "ш.": ("шоссе", "ш"),
    "пл.": ("площадь", "пл"),
    "наб.": ("набережная", "наб"),
    "пр-д": ("проезд", "пр-д"),
    "туп.": ("тупик", "туп"),
    "ал.": ("аллея", "ал"),
    "мкр.": ("микрорайон", "мкр-н", "мкр"),
    "тракт": ("тракт",),
}

# Maps each house number suffix field to its standard abbreviation and spellings.
HOUSE_SUFFIXES = {
    "block": ("корп.", ("корпус", "корп", "к")),
    "structure": ("стр.", ("строение", "стр", "с")),
    "letter": ("лит.", ("литера", "литер", "лит")),
}

# Latin homoglyphs commonly typed in place of the corresponding Cyrillic letters.
LATIN_LOOKALIKES = "aceopxy"
CYRILLIC_ORIGINALS = "асеорху"


def _regex_alternation(groups: Iterable[Iterable[str]]) -> str:
    return "|".join(spelling for spellings in groups for spelling in spellings)


_STREET_TYPE = _regex_alternation(STREET_TYPES.values())
_LEADING_TYPE = rf"^({_STREET_TYPE})(?:\. ?| )(?=.)"
_TRAILING_TYPE = rf" ({_STREET_TYPE})\.?$"
_SINGLE_LETTER = r"\p{L}(?![\p{L}0-9]|\.? ?[0-9])"
_NUMBER = rf"[0-9]++(?:[ -]?{_SINGLE_LETTER})?"
_SUFFIX_VALUE = rf"(?:{_NUMBER}|(?<=[. ])\p{{L}}[0-9]*+)"
_SUFFIX = rf"[, ]*+(?:{_regex_alternation(s for _, s in HOUSE_SUFFIXES.values())})\.? ?{_SUFFIX_VALUE}"
_HOUSE_WORD = r"(?:дом|д)\.? ?"
# Capture groups: street, house number (corner buildings have two) and suffixes.
_ADDRESS = (
    rf"^([^,]+?)(?:[, ]++(?:{_HOUSE_WORD})?({_NUMBER}(?:[/\\]{_NUMBER})?)((?:{_SUFFIX})*+))?"
    r"[,. ]*+$"
)


def replace_latin_homoglyphs(text: Column) -> Column:
    """Replace Latin homoglyphs with Cyrillic in lowercase ``text``, unless it has a Latin word."""
    translated = translate(text, LATIN_LOOKALIKES, CYRILLIC_ORIGINALS)
    return when(text.rlike("[a-z]{2}"), text).otherwise(translated)


def split_address(text: Column) -> dict[str, Column]:
    """Split an address in ``normal_form`` into raw ``street``, ``house`` and ``suffixes`` columns."""
    names = ("street", "house", "suffixes")
    return {
        name: regexp_extract(text, _ADDRESS, group)
        for group, name in enumerate(names, 1)
    }


def build_address_struct(street: Column, house: Column, suffixes: Column) -> Column:
    """Build a struct of address components from the output of ``split_address``.

    Its fields are ``street_type``, ``street_name``, ``house_number``, ``block``, ``structure`` and
    ``letter``, each null if absent. The struct is null if the address cannot be fully parsed.
    """

    def extract_suffix(spellings: Iterable[str]) -> Column:
        pattern = (
            rf"(?<!\p{{L}})(?:{_regex_alternation([spellings])})\.? ?({_SUFFIX_VALUE})"
        )
        return _normalize_house_number(regexp_extract(suffixes, pattern, 1))

    is_parsed = (street != "") & ~street.rlike(rf"(?:^| ){_HOUSE_WORD}[0-9]")
    street_type, street_name = _split_street(street)
    address = struct(
        street_type.alias("street_type"),
        street_name.alias("street_name"),
        _normalize_house_number(house).alias("house_number"),
        *(
            extract_suffix(spellings).alias(field)
            for field, (_, spellings) in HOUSE_SUFFIXES.items()
        ),
    )
    return when(is_parsed, address)


def standard_address(address: Column) -> Column:
    """``address_parts`` written the standard way: ``ул. Лесная, д. 5А, корп. 1``."""
    components = [
        concat_ws(" ", address["street_type"], address["street_name"]),
        concat(lit("д. "), address["house_number"]),
        *(
            concat(lit(f"{abbr} "), address[field])
            for field, (abbr, _) in HOUSE_SUFFIXES.items()
        ),
    ]
    return when(address.isNotNull(), concat_ws(", ", *components)).alias(
        "standard_address"
    )


def _split_street(street: Column) -> tuple[Column, Column]:
    # In "Набережная ул." both words match a street type; prefer the abbreviation or "улица".
    type_is_last = ~street.rlike(_LEADING_TYPE) | street.rlike(r" (?:улица|ул|пер)\.?$")
    lookup = {
        spelling: abbr
        for abbr, spellings in STREET_TYPES.items()
        for spelling in spellings
    }
    abbreviations = map_from_arrays(lit(list(lookup)), lit(list(lookup.values())))

    def apply_type_pattern(regex_fn) -> Column:
        return when(type_is_last, regex_fn(_TRAILING_TYPE)).otherwise(
            regex_fn(_LEADING_TYPE)
        )

    raw_type = apply_type_pattern(lambda pattern: regexp_extract(street, pattern, 1))
    name = apply_type_pattern(lambda pattern: regexp_replace(street, pattern, ""))
    return try_element_at(abbreviations, raw_type), _to_title_case(name)


def _to_title_case(name: Column) -> Column:
    """Capitalize each word, including each part of a hyphenated word."""
    spaced = regexp_replace(name, r"(?<=\p{L})-(?=\p{L})", "- ")
    return regexp_replace(initcap(spaced), r"(?<=\p{L})- ", "-")


def _normalize_house_number(number: Column) -> Column:
    """Normalize ``5 а`` and ``5-а`` to ``5А``, backslashes to slashes and empty strings to null."""
    return nullif(upper(translate(number, "\\ -", "/")), lit(""))
