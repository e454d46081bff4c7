"""Tests for cell-level rules and the cleansing operators that apply them to DataFrames."""

import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.functions import labels, parsing, text, times
from ledgerloom.functions.sql import identifier, literal
from ledgerloom.ledger import NULL_TOKENS
from ledgerloom.operators import cleansing
from tests.support import create_df, rows


def apply_rule(spark, rule, values):
    df = create_df(spark, "cell string", [(value,) for value in values])
    return dict(df.selectExpr("cell", rule("cell")).collect())


def check(spark, rule, expected, invalid=()):
    expected = expected | dict.fromkeys(invalid)
    assert apply_rule(spark, rule, expected) == expected


def test_ascii_folding_matches_nfkd_for_every_assigned_character(spark):
    assigned_chars = "".join(
        character
        for character in map(chr, range(sys.maxunicode))
        if unicodedata.category(character) not in ("Cn", "Cs", "Co")
    )
    chunks = [
        assigned_chars[start : start + 200]
        for start in range(0, len(assigned_chars), 200)
    ]
    folded = [
        unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode()
        for c in chunks
    ]
    check(spark, text.fold, dict(zip(chunks, folded)), invalid=[None])


def test_cleansing_blanks_only_exact_null_tokens(spark):
    blanked = dict.fromkeys([None, "", "nán", "Ｎone", *NULL_TOKENS], "")
    unchanged = {value: value for value in (" N/A", "banana", "007", " ", "NAN")}
    folded = {
        "Saída": "Saida",
        "nº": "no",
        "½": "12",
        "Straße": "Strae",
        "€5": "5",
        "ÑA": "NA",
    }
    check(spark, text.cleanse, blanked | unchanged | folded)


def test_cleanse_cells_matches_stepwise_cleansing(spark):
    values = [None, "", "NULL", "nán", "ÑA", "Saída", " x ", "ß"]
    raw_df = create_df(spark, "n int, cell string", list(enumerate(values))).toDF(
        "n", "Número.Doc"
    )
    stepwise_df = cleansing.fold_accents(cleansing.normalize_nulls(raw_df))
    assert rows(cleansing.stringify(stepwise_df, ["Número.Doc"])) == rows(
        cleansing.cleanse_cells(raw_df)
    )


def test_stringify_accepts_any_type(spark):
    mixed_df = create_df(
        spark, "n int, day date, word string", [(1, date(2025, 1, 2), "None"), ()]
    )
    assert rows(cleansing.stringify(mixed_df)) == [
        ("", "", ""),
        ("1", "2025-01-02", ""),
    ]


def test_fill_defaults_treats_blanks_as_missing_unless_disabled(spark):
    df = create_df(spark, "fornecedor string", [(None,), ("",), ("nan",), (" ",)])
    assert rows(cleansing.fill_defaults(df)) == [(" ",)] + [("Não Informado",)] * 3
    nulls_filled_df = cleansing.fill_defaults(df, blank_is_missing=False)
    assert rows(nulls_filled_df) == [("",), (" ",), ("Não Informado",), ("nan",)]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b int", [(1, 2), (1, 2)])
    second_df = create_df(spark, "c int, a int", [(3, 4)])
    assert rows(cleansing.union_by_name([first_df, second_df])) == [
        (1, 2, None)
    ] * 2 + [(4, None, 3)]


def test_parse_time_is_day_first_and_rejects_invalid_timestamps(spark):
    valid = {
        "1/2/2025": datetime(2025, 2, 1),
        " 2025-02-01 07:05 ": datetime(2025, 2, 1, 7, 5),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        # This time falls in a DST gap in the session time zone.
        "04/11/2018 00:30": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        None,
        "",
        "31/02/2025",
        "1/13/2025",
        "01/01/1899",
        "2025-2-1",
        "1/2/2025 7:05",
    ]
    check(
        spark, parsing.parse_time, valid, invalid + ["1/2/2025 10:00:60", "1/2/2025\n"]
    )


def test_parse_dates_accepts_custom_formats(spark):
    df = create_df(spark, "day string", [("02.01.2025",), ("20250103",), ("1/2/2025",)])
    parsed_df = cleansing.parse_dates(df, ["day"], ["dd.MM.yyyy", "yyyyMMdd"])
    assert rows(parsed_df) == [
        (datetime(2025, 1, 2),),
        (datetime(2025, 1, 3),),
        (None,),
    ]


def test_amounts_are_rounded_half_away_from_zero(spark):
    valid = {
        "1.234,565": "1234.57",
        "-0,005": "-0.01",
        " 007 ": "7",
        "1.000": "1000",
        "999999999999999,999": "1000000000000000",
        "0,00" + "4" + "9" * 60: "0",
    }
    invalid = [None, "12.50", "R$ 5,00", "1234.567", "5,", ",5", "+5", "1e3", "1" * 16]
    check(
        spark, parsing.parse_amount, {k: Decimal(v) for k, v in valid.items()}, invalid
    )


def test_parse_amount_with_decimal_point(spark):
    def rule(column):
        return parsing.parse_amount(column, decimal_mark=".")

    check(spark, rule, {"1,234.5": Decimal("1234.50")}, invalid=["12,50"])
    with pytest.raises(ValueError):
        parsing.parse_amount("cell", decimal_mark=";")


def test_parse_id_accepts_only_digits(spark):
    valid = {"007": 7, "9" * 18: int("9" * 18)}
    check(
        spark,
        parsing.parse_id,
        valid,
        [None, "", "123.0", " 7", "-1", "7\n", "1" * 19, "٣"],
    )


def test_entry_sign_ignores_case_accents_and_surrounding_spaces(spark):
    valid = {
        "Entrada": 1,
        " entrada ": 1,
        "Ｅｎｔｒａｄａ": 1,
        "SAÍDA": -1,
        "Saída": -1,
    }
    check(
        spark, parsing.entry_sign, valid, [None, "", "Estorno", "Entrada…", "\tSaida"]
    )


def test_category_levels_are_dot_separated_segments(spark):
    def rule(code):
        return f"array({', '.join(labels.truncate_category_code(code, depth) for depth in (1, 2, 3))})"

    levels = {
        "1.1.01.9": ["1", "1.1", "1.1.01"],
        "2.3": ["2", "2.3", None],
        "..": ["", ".", ".."],
        "NAO_ALOCADO": ["NAO_ALOCADO", None, None],
    }
    check(spark, rule, levels)


def test_account_key_extracts_account_number(spark):
    matched = {"ALFA CC 100.000-1": "100.000-1", "BANCO DE CIMA CP 007": "007"}
    unmatched = {label: label for label in ("Caixa", "ALFA cc 1", "ALFA CC 1 ", "CC 1")}
    check(spark, labels.account_key, matched | unmatched)


def test_folder_names_and_normalized_names_differ(spark):
    name = "Missão São José-Sul"
    check(
        spark,
        lambda column: labels.resolve_folder_name(column, "''"),
        {name: "missao_sao_jose-sul"},
    )
    check(spark, labels.normalized_name, {name: "missão_são_josé_sul"})


def test_age_counts_whole_days_and_is_negative_for_future_timestamps(spark):
    def age_in_days(column):
        return times.whole_days_between(
            f"CAST({column} AS TIMESTAMP_NTZ)", literal(datetime(2027, 1, 9))
        )

    check(
        spark,
        age_in_days,
        {"2027-01-01 01:00": 7, "2027-01-01 00:00": 8, "2027-01-09 00:01": -1},
    )


def test_sql_literals_and_identifiers_are_escaped(spark):
    values = ["d'Oeste \\ ${spark.app.name} \n", 1e-7, -3, True, None, date(2025, 1, 2)]
    name = "a`b.c"
    result_df = spark.range(1).selectExpr(
        *(f"{literal(v)} AS {identifier(name)}" for v in values)
    )
    assert list(result_df.first()) == values
    assert result_df.columns[0] == name


def test_entry_sign_matches_nfkd_reference_across_unicode(spark):
    def expected_sign(value):
        folded = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()
        return {"ENTRADA": 1, "SAIDA": -1}.get(folded.strip(" ").upper())

    characters = (chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF)
    sample_chars = [
        c
        for c in characters
        if unicodedata.decomposition(c) or ord(c) % 997 < 2 or c < "Ѐ"
    ]
    templates = [
        "{}Saida",
        "{}aida",
        "S{}ida",
        "Sa{}da",
        "Sai{}a",
        "Sai{}",
        "Ent{}a",
        "{}ntrada",
    ]
    templates += ["E{}trada", "En{}rada", "Ent{}ada"]
    entry_types = [
        template.format(character)
        for template in templates
        for character in sample_chars
    ]
    df = create_df(spark, "tipo string", zip(entry_types))
    signed_df = df.selectExpr("*", f"{parsing.entry_sign('tipo')} AS sinal")
    assert set(rows(signed_df.dropna())) == {
        (value, expected_sign(value)) for value in entry_types if expected_sign(value)
    }
