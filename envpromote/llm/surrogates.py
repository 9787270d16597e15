"""Pseudonymize PII with keyed surrogates, using only DataFrame functions.

Mentions that differ only in case, punctuation, country code or gendered surname suffix normalize to
the same entity. Each entity maps to one surrogate across the corpus, derived from a hash of a
secret key and the entity. Surrogates preserve the entity's kind and script, and each mention's
format. A surrogate that collides with another surrogate or a real entity is regenerated, so
distinct entities stay distinct. Given names are permuted within their list to preserve script and
gender.

Null texts and texts without PII are unchanged. Row ids do not affect the result, and duplicate rows
produce the same text. Long texts are scanned in full. Other columns are not scanned.
"""

import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from envpromote.common.frames import (
    typed_literal,
    union_all,
    with_column_evaluated_once,
)
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.errors import RefusedError
from envpromote.functions.columns import bind_once
from envpromote.llm.corpus import KEY_COLUMNS, Corpus
from envpromote.llm.entities import (
    GIVEN_NAMES,
    GivenNames,
    flatten_given_names,
    extract_digits,
    build_iban,
    classify_mention,
    build_mention_pattern,
    append_luhn_digit,
)

MAX_ATTEMPTS = 64

# After this many attempts, assume the format has few unused values and allow a longer surrogate.
_FORMAT_PRESERVING_ATTEMPTS = 2

_ENTITY_KEY = ("kind", "entity")
_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_SEPARATOR_PATTERN = "[^0-9A-Z]"

# Replacement alphabet for each character class: digits, then vowels and consonants by script.
_ALPHABETS = {
    "[0-9]": "0123456789",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Slavic and Greek surname suffixes, preserved because they indicate gender.
_SURNAME_SUFFIX_PATTERN = (
    r"(?<=..)(?:ова?|ева?|ина?|ский|ская|ος|ου|ης|η|ski|ska|ova?|ová)$"
)


def pseudonymize_pii(
    docs: DataFrame,
    secret_key: str,
    given_names: GivenNames = GIVEN_NAMES,
    with_counts: bool = False,
) -> DataFrame:
    """Replace PII in the documents with surrogates, preserving the input columns.

    `with_counts` adds an `n_replaced` column. Anyone with `secret_key` can verify guesses of the
    original values. The originals are also stored in the checkpoint directory while the job runs.
    """
    names = flatten_given_names(given_names)
    if len(set(names)) < len(names) or any(
        len(group) < 2 for group in given_names.values()
    ):
        raise ValueError(
            "each list needs two given names or more, and a name belongs to one list"
        )
    corpus, text = Corpus(docs), col("text")
    pattern = build_mention_pattern(text, given_names)
    matches = with_column_evaluated_once(
        corpus.rows, "found", regexp_extract_all(text, pattern, 0)
    )
    mentions = materialize(
        matches.select(*KEY_COLUMNS, posexplode("found").alias("number", "mention"))
        .withColumn("kind", classify_mention(col("mention"), given_names))
        .withColumn("entity", _normalize_mention(col("kind"), col("mention")))
    )
    entities = mentions.filter(col("kind").isNotNull()).select(*_ENTITY_KEY).distinct()
    surrogates = _assign_surrogates(materialize(entities), secret_key, given_names)
    formatted = _apply_mention_format(
        col("kind"), col("mention"), col("surrogate")
    ).alias("written")
    sorted_mentions = sort_array(collect_set(struct("number", "kind", formatted)))
    n_replaced = size(array_compact(sorted_mentions["kind"])).cast("long")
    replacements = (
        join_skewed(mentions, surrogates, _ENTITY_KEY, KEY_COLUMNS, "left")
        .groupBy(*KEY_COLUMNS)
        .agg(
            sorted_mentions["written"].alias("replacements"),
            n_replaced.alias("n_replaced"),
        )
    )
    joined = corpus.join(materialize(replacements.filter("n_replaced > 0")))
    segments = zip_with(
        split(text, pattern), "replacements", lambda a, b: concat_ws("", a, b)
    )
    new_text = when(col("replacements").isNotNull(), array_join(segments, ""))
    extra_columns = ["n_replaced"] if with_counts else []
    return corpus.documents(joined.fillna(0, "n_replaced"), new_text, *extra_columns)


def _normalize_mention(kind: Column, mention: Column) -> Column:
    """Return the canonical form shared by all mentions of an entity."""
    national_number = extract_digits(regexp_replace(mention, r"^\+\d{1,3}[ .-]", ""))
    return (
        when(kind == "phone", right(regexp_replace(national_number, "^0", ""), lit(10)))
        .when(
            kind.isin(*_NUMERIC_KINDS), regexp_replace(mention, _SEPARATOR_PATTERN, "")
        )
        .when(
            kind == "surname",
            regexp_replace(lower(mention), _SURNAME_SUFFIX_PATTERN, ""),
        )
        .when(kind == "email", lower(mention))
        .otherwise(mention)
    )


def _assign_surrogates(
    entities: DataFrame, secret_key: str, given_names: GivenNames
) -> DataFrame:
    """Assign each entity a unique `surrogate`. On a collision, the entity that sorts first wins."""
    is_given_name = col("kind") == "given_name"
    mapped_name = try_element_at(
        typed_literal(
            _build_name_mapping(given_names, secret_key), "map<string,string>"
        ),
        "entity",
    )
    assigned = [entities.filter(is_given_name).withColumn("surrogate", mapped_name)]
    originals = entities.withColumn("surrogate", col("entity"))
    pending = entities.filter(~is_given_name)
    surrogate_columns = ["kind", "surrogate"]
    for attempt in range(MAX_ATTEMPTS):
        seed = sha2(
            concat_ws(
                ":", lit(_hmac_sha256(secret_key, f"draw {attempt}")), *_ENTITY_KEY
            ),
            256,
        )
        candidates = pending.select(*_ENTITY_KEY, seed.alias("seed"))
        candidates = with_column_evaluated_once(
            candidates, "surrogate", _generate_candidate(attempt)
        ).drop("seed")
        reserved = union_all([originals, *assigned]).select(
            *surrogate_columns, lit(True).alias("taken")
        )
        is_first = (
            row_number().over(Window.partitionBy(*surrogate_columns).orderBy("entity"))
            == 1
        )
        checked = candidates.join(reserved, surrogate_columns, "left").withColumn(
            "won", is_first & col("taken").isNull()
        )
        checked, n_collisions = materialize_measured(checked, count_if(~col("won")))
        assigned.append(checked.filter("won").select(*_ENTITY_KEY, "surrogate"))
        if not n_collisions:
            return union_all(assigned)
        pending = checked.filter("not won")
    raise RefusedError(
        f"{n_collisions} entities found no free surrogate in {MAX_ATTEMPTS} draws"
    )


def _hmac_sha256(secret_key: str, message: str) -> str:
    return hmac.new(secret_key.encode(), message.encode(), "sha256").hexdigest()


def _build_name_mapping(given_names: GivenNames, secret_key: str) -> dict[str, str]:
    """Map each name one-to-one to a different name in its list by a keyed cyclic permutation."""
    cycles = (
        sorted(group, key=lambda name: _hmac_sha256(secret_key, name))
        for group in given_names.values()
    )
    return {cycle[i - 1]: name for cycle in cycles for i, name in enumerate(cycle)}


def _generate_candidate(attempt: int) -> Column:
    """Generate this attempt's candidate surrogate from the `kind`, `entity` and `seed` columns."""
    kind = col("kind")
    entity = col("entity")
    seed = col("seed")
    padded_name = concat(
        substring_index(entity, "@", 1),
        lit("na" * (attempt // _FORMAT_PRESERVING_ATTEMPTS)),
    )
    template = when(kind.isin("email", "surname"), padded_name).otherwise(entity)

    def format_candidate(scrambled: Column) -> Column:
        first_digit = left(
            entity, lit(1)
        )  # Identifies the card network or phone region
        country_code = left(entity, lit(2))
        return (
            when(
                kind == "email",
                concat(scrambled, lit("@example."), _get_reserved_domain(entity)),
            )
            .when(
                kind == "ip",
                _generate_ip_address(
                    entity, seed, attempt < _FORMAT_PRESERVING_ATTEMPTS
                ),
            )
            .when(
                kind == "card",
                append_luhn_digit(concat(first_digit, substr(scrambled, lit(3)))),
            )
            .when(
                kind == "iban",
                build_iban(country_code, upper(substr(scrambled, lit(5)))),
            )
            .when(kind == "phone", concat(first_digit, substr(scrambled, lit(2))))
            .otherwise(scrambled)
        )

    return bind_once(_scramble_text(template, seed), format_candidate)


def _scramble_text(template: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant in `template` with one of its class and script."""

    def replace_char(char: Column, index: Column) -> Column:
        cases = (
            when(char.rlike(pattern), chars) for pattern, chars in _ALPHABETS.items()
        )
        alphabet = coalesce(*cases, char)
        return bind_once(
            alphabet,
            lambda chars: substring(
                chars, _seeded_randint(seed, index, 1, length(chars)), 1
            ),
        )

    return array_join(transform(split(template, ""), replace_char), "")


def _seeded_randint(
    seed: Column, index: Column, low: Column | int, high: Column | int
) -> Column:
    return (pmod(xxhash64(seed, index), lit(high) - low + 1) + low).cast("int")


def _get_reserved_domain(address: Column) -> Column:
    """Return the TLD of a reserved example domain, so surrogate addresses are never real."""
    tld = substring_index(address, ".", -1)
    return when(tld.isin("net", "org"), tld).otherwise("com")


def _generate_ip_address(entity: Column, seed: Column, preserve_widths: bool) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width_index = length(original) - 1
        low = lit([1, 10, 100])[width_index]
        high = lit([9, 99, 223])[width_index]
        octet = (
            _seeded_randint(seed, index, low, high)
            if preserve_widths
            else _seeded_randint(seed, index, 1, 254)
        )
        return octet.cast("string")

    return array_join(transform(split(entity, r"\."), generate_octet), ".")


def _apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's punctuation, case and suffix to the surrogate."""

    def replace_char(char: Column, index: Column) -> Column:
        offset_from_end = length(
            regexp_replace(substr(mention, index + 1), _SEPARATOR_PATTERN, "")
        )
        should_replace = ~char.rlike(_SEPARATOR_PATTERN) & (
            offset_from_end <= length(surrogate)
        )
        return when(
            should_replace, substring(surrogate, -offset_from_end, 1)
        ).otherwise(char)

    capitalized = concat(upper(surrogate.substr(1, 1)), substr(surrogate, lit(2)))
    name_parts = transform(split(surrogate, "(?<=['’-])"), lambda part: initcap(part))
    surname = concat(
        array_join(name_parts, ""),
        regexp_extract(lower(mention), _SURNAME_SUFFIX_PATTERN, 0),
    )
    is_uppercase = mention == upper(mention)
    return (
        when(kind.isNull(), mention)
        .when(
            kind.isin(*_NUMERIC_KINDS),
            array_join(transform(split(mention, ""), replace_char), ""),
        )
        .when(kind == "surname", when(is_uppercase, upper(surname)).otherwise(surname))
        .when(is_uppercase, upper(surrogate))
        .when(mention.rlike(r"^\p{Lu}"), capitalized)
        .otherwise(surrogate)
    )
