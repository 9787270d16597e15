import re
from collections import Counter

from envpromote.llm.entities import GIVEN_NAMES
from envpromote.llm.queries import surrogate_texts
from envpromote.llm.surrogates import pseudonymize_pii
from tests.llm.samples import documents, make_edge_case_rows, check_and_collect_texts

# All names, addresses and numbers in this module are synthetic.
NUMBERS = [
    "+1 (774) 555-0102",
    "774.555.0102",
    "4000 0000 0000 0002",
    "4000000000000002",
]
NUMBERS += ["000-12-3456", "192.0.2.17", "+49 30 1234 5678", "030/12345678"]


def replaced(spark, texts: list[str], key: str = "test key") -> list[str]:
    docs = documents(spark, enumerate(texts))
    return [
        text
        for _, text in sorted(
            check_and_collect_texts(pseudonymize_pii(docs, key), docs)
        )
    ]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(number)) % 10
        == 0
    )


def test_number_surrogates_preserve_format_and_match_across_documents(
    spark, either_size
):
    *surrogates, joined = replaced(spark, [*NUMBERS, f"é😀 {' '.join(NUMBERS)}."])
    assert joined == f"é😀 {' '.join(surrogates)}."
    for before, after in zip(NUMBERS, surrogates):
        assert before != after and re.sub(r"\d", "0", before) == re.sub(
            r"\d", "0", after
        )
    assert extract_digits(surrogates[0]) == "1" + extract_digits(surrogates[1])
    assert extract_digits(surrogates[2]) == surrogates[3] and surrogates[3].startswith(
        "4"
    )
    assert passes_luhn(surrogates[3])
    assert all(int(octet) < 256 for octet in surrogates[5].split("."))
    assert extract_digits(surrogates[6]) == "49" + extract_digits(
        surrogates[7]
    ).removeprefix("0")


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, russian, greek = replaced(
        spark,
        [
            "Quillby said: Maria Quillby met Dr. O'Vane and John. Ms Quillby left Johnsville.",
            "Иван Тестов и Анна Тестова",
            "Νίκος Δοκιμος",
        ],
    )
    pattern = r"(\w+) said: (\w+) \1 met Dr\. ([A-Z]'[A-Z]\w+) and (\w+)\. Ms \1 left Johnsville\."
    surname, latin_female, doctor_surname, latin_male = re.fullmatch(
        pattern, english
    ).groups()
    assert not {surname, latin_female, doctor_surname, latin_male} & {
        "Quillby",
        "Maria",
        "O'Vane",
        "John",
    }
    assert (
        latin_female in GIVEN_NAMES["latin", "female"]
        and latin_male in GIVEN_NAMES["latin", "male"]
    )
    cyrillic_male, cyrillic_surname, cyrillic_female = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+ов) и (\w+) \2а", russian
    ).groups()
    assert (
        cyrillic_male in GIVEN_NAMES["cyrillic", "male"]
        and cyrillic_female in GIVEN_NAMES["cyrillic", "female"]
    )
    assert cyrillic_surname != "Тестов"
    assert re.fullmatch(r"\w+ [Α-Ω][α-ω]+ος", greek) and "Δοκιμ" not in greek


def test_uppercase_surname_maps_to_same_surrogate(spark):
    english, russian, without_context = replaced(
        spark,
        ["QUILLBY: I am Dr. Quillby.", "Анна Тестова. ТЕСТОВА", "QUILLBY and NASA"],
    )
    speaker, surname = re.fullmatch(r"(\w+): I am Dr\. (\w+)\.", english).groups()
    assert speaker == surname.upper() != "QUILLBY"
    surname, signature = re.fullmatch(r"\w+ (\w+ова)\. (\w+)", russian).groups()
    assert signature == surname.upper() != "ТЕСТОВА"
    assert without_context == "QUILLBY and NASA"


def test_iban_surrogates_preserve_country_and_format_with_valid_check_digits(spark):
    ibans = [
        "DE00 1234 5678 0000 0000 01",
        "DE00123456780000000001",
        "NL00 TEST 0000 0000 01",
    ]
    non_ibans = ["DE00 1234 5678", "XX00123456780000000001"]
    *surrogates, unchanged = replaced(spark, [*ibans, ", ".join(non_ibans)])
    assert unchanged == ", ".join(non_ibans)
    assert surrogates[0].replace(" ", "") == surrogates[1]
    for before, after in zip(ibans, surrogates):
        assert after[:2] == before[:2] and after[4:] != before[4:]
        assert re.fullmatch(
            re.sub(r"\d", r"\\d", re.sub("[A-Z]", "[A-Z]", before)), after
        )
        rotated = (after[4:] + after[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def test_surrogates_are_deterministic_per_key(spark):
    texts = [
        "<some.one+7@mail.test.org>",
        "SOME.ONE+7@MAIL.TEST.ORG",
        "写信someone@mail.test。",
    ]
    result = replaced(spark, texts)
    assert re.fullmatch(r"<[a-z]{4}\.[a-z]{3}\+\d@example\.org>", result[0])
    assert result[1] == result[0][1:-1].upper() and re.fullmatch(
        "写信[a-z]{7}@example.com。", result[2]
    )
    assert replaced(spark, texts[::-1]) == result[::-1]
    assert not set(replaced(spark, texts, "another key")) & set(result)


def test_surrogates_do_not_collide_in_small_value_space(spark):
    originals = [
        f"{vowel}@{host}.com"
        for vowel in "aei"
        for host in ("example", "b.test", "c.test")
    ]
    originals += [f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}" for n in range(729)]
    [text] = replaced(spark, [" ".join(originals * 2)])
    surrogates = text.split()
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )


def test_updates_text_and_n_chars_only_for_documents_with_pii(spark):
    non_pii_text = "Version 1.2.3.4.5 of 2024-01-02 costs 12.50, see 999.1.1.1 or Public License @ 3."
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (1, non_pii_text),
        (2, "Order 4000000000000001"),
    ]
    docs = documents(spark, rows + [(None, "at someone@a.test")] * 2)
    result = pseudonymize_pii(
        docs.selectExpr("*", "-1L as n_chars"), "test key"
    ).collect()
    assert Counter(row[:2] for row in result if row.n_chars == -1) == Counter(rows)
    changed = [(row.n_chars, row.text) for row in result if row.n_chars != -1]
    assert changed == [(len("at someone@example.com"), changed[0][1])] * 2


def test_empty_input(spark):
    assert replaced(spark, []) == []


def test_sample_corpus(spark, sample_dir, sample_rows):
    pii_pattern = re.compile(
        r"\S+@\S+\.\w+|\+1 \(\d+\) \d+-\d+|\b[2-6]\d{15}\b|\b\d+(?:\.\d+){3}"
    )
    result = {row.doc_id: row for row in surrogate_texts(spark, sample_dir).collect()}
    assert any(row.n_replaced for row in result.values())
    for doc_id, text, _ in sample_rows:
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        actual = result[doc_id]
        assert actual.n_replaced == len(pii_values) and not any(
            value in actual.text for value in pii_values
        )
        assert pii_pattern.split(actual.text) == pii_pattern.split(text)
