"""PII detection for addresses, numbers and names, using only native Spark expressions.

Given names are matched against lists. A capitalised word after a given name or title is treated as
a surname and then matched throughout that text, including in upper case. Names in caseless scripts
are not detected. IBANs are matched by country code and length, so mistyped ones are detected too.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    format_string,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    translate,
    upper,
    when,
)

from envpromote.functions.columns import bind_once
from envpromote.llm.expressions import total

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES: GivenNames = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Carmen Catherine Charlotte Claudia Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
        Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Matthew Michael Miguel
        Mohammed Nicolas Paul Peter Philippe Rahul Richard Robert Stefan Steven Thomas William
        """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics that precede a surname.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# European country codes by international bank account number (IBAN) length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "UA",
    31: "MT",
}

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NATIONAL_IBAN_PATTERN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# PII types that can be identified by format alone, in order of precedence.
PII_PATTERNS = {
    "email": r"[\p{LC}\d][\p{LC}\w.%+-]{0,255}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "iban": rf"(?=[A-Z][A-Z]\d)(?:{_NATIONAL_IBAN_PATTERN})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "card": r"(?<!\d\.)(?:[2-6]\d{3}(?:[ -]?\d{4}){3}(?:\d{3})?|3\d{3}[ -]?\d{6}[ -]?\d{4,5})",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ ().-]{0,2}\d){8,14}(?![./-]\d)"
        r"|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|0\d(?:[ .]\d{2}){4}"
    ),
}

_SURNAME_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
)


def flatten_given_names(given_names: GivenNames) -> list[str]:
    """Return the given names of all scripts and genders as a single list."""
    return [name for names in given_names.values() for name in names]


def build_mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a per-row regex matching every PII mention in the text. Names match word by word."""
    given_re = _build_alternation(flatten_given_names(given_names))
    name_start = r"(?=\p{Lu})(?<!\p{L})"
    word_end = r"(?!\p{L})"
    full_name_re = rf"{name_start}(?:{_build_alternation(TITLES)}\.? |{given_re} ){{1,6}}+({_SURNAME_PATTERN}){word_end}"
    surnames = array_distinct(regexp_extract_all(text, lit(full_name_re), 1))
    case_variants = flatten(transform(surnames, lambda name: array(name, upper(name))))
    # Sort descending so a hyphenated surname is tried before its prefix.
    names_re = concat_ws("|", sort_array(case_variants, asc=False), lit(given_re))
    prefix = rf"(?<![0-9A-Za-z])(?:{'|'.join(PII_PATTERNS.values())}|{name_start}(?:"
    return concat(lit(prefix), names_re, lit(rf"){word_end})(?![0-9A-Za-z])"))


def classify_mention(mention: Column, given_names: GivenNames) -> Column:
    """Return a `PII_PATTERNS` key, `given_name` or `surname`; null if a card fails the Luhn check."""
    pattern_labels = (
        when(mention.rlike(f"^(?:{pattern})$"), label)
        for label, pattern in PII_PATTERNS.items()
    )
    given_name_label = when(
        mention.isin(flatten_given_names(given_names)), "given_name"
    )
    passes_luhn = append_luhn_digit(
        regexp_replace(mention, r"\D|\d$", "")
    ) == extract_digits(mention)
    pii_type = coalesce(*pattern_labels, given_name_label, lit("surname"))
    return bind_once(
        pii_type, lambda label: when((label != "card") | passes_luhn, label)
    )


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from the text."""
    return regexp_replace(text, r"\D", "")


def append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a string of digits."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).try_cast("int")

    checksum = total(transform(split(reverse(digits), ""), luhn_term))
    return concat(digits, pmod(-checksum, lit(10)).cast("string"))


def build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits from a country code and national account number."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), mod97_step
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _build_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"
