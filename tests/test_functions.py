"""Column expressions on hand-picked values. The broken CSV and JSON here is made up for the tests."""

import re
import unicodedata

from pyspark.sql.functions import col, lit, to_json, when

from cratehouse.functions import csv_records, json_values, names, numbers, statistics
from cratehouse.functions.predicates import all_not_null, any_not_null
from cratehouse.runtime import create_local_df
from cratehouse.schemas import DOUBLE, TEXT, schema
from tests.support import collect_sorted_rows


def assert_column_outputs(spark, column_fn, expected: dict):
    input_df = create_local_df(spark, zip(expected), schema(text=TEXT))
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == expected


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {" 7 ": 7.0, "-.5": -0.5, "+3.": 3.0, "1E-3": 0.001, "3000000000": 3e9}
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "-inf",
        "1e999",
        "0,5",
        "1d",
        "0x10",
        "1_0",
        "\t7",
        "7\n",
        "٧",
        ".",
        "1 2",
    ]
    assert_column_outputs(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_rounds_half_away_from_zero_and_rejects_int32_overflow(spark):
    valid = {
        "12.5": 13,
        "-12.5": -13,
        "12.4": 12,
        "2011.0": 2011,
        "8e1": 80,
        "2147483647.4": 2**31 - 1,
    }
    assert_column_outputs(
        spark,
        numbers.parse_integer,
        valid | dict.fromkeys(["2147483647.5", "3000000000", "1e999", "x", None]),
    )


def test_decades_are_floored(spark):
    expected = {
        "1999": 1990,
        "2000": 2000,
        "1999.5": 2000,
        "0": 0,
        "-1": -10,
        "x": None,
    }
    assert_column_outputs(
        spark, lambda year: numbers.decade_of(numbers.parse_integer(year)), expected
    )


def test_value_type_inference(spark):
    expected = {
        None: "null",
        " -4 ": "integer",
        "4.0": "decimal",
        str(2**63): "decimal",
        "": "text",
        "NaN": "text",
    }
    assert_column_outputs(spark, numbers.value_kind, expected)


NAME_KEYS = {
    "Zoë Vale": "zoe vale",
    "Zoe\u0308 VALE": "zoe vale",
    "Dörr (Live) [2004]": "dorr",
    "UP/DOWN_10": "up down 10",
    "İnce \u212a": "ince k",
    "A feat. B": "a feat b",
    "A (x [y] z) B": "a z b",
    "A (mixed] B": "a b",
    "A (open": "a open",
    "A (two\nlines)": "a two lines",
    "plain\n": "plain",
    "two  spaces": "two spaces",
    "Mørk Straße Łuk": "m rk stra e uk",
    "東京" * 5000: "",
    "": "",
    None: None,
}


def test_name_key_normalizes_names(spark):
    assert_column_outputs(spark, names.name_key, NAME_KEYS)


def test_name_key_matches_reference_for_unicode_3_2_characters(spark):
    def compute_reference_key(name):
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return " ".join(re.findall("[a-z0-9]+", unaccented.lower()))

    # Exclude newer characters because Java and Python may support different Unicode versions.
    stable_chars = [
        chr(code)
        for code in range(0x30000)
        if unicodedata.ucd_3_2_0.category(chr(code)) not in ("Cn", "Cs")
    ]
    assert_column_outputs(
        spark,
        names.name_key,
        {f"a{char}b": compute_reference_key(f"a{char}b") for char in stable_chars},
    )


def test_name_key_is_idempotent(spark):
    assert_column_outputs(
        spark, names.name_key, {key: key for key in NAME_KEYS.values()}
    )


def test_fold_accents_strips_diacritics_in_any_script(spark):
    assert_column_outputs(
        spark,
        names.fold_accents,
        {"Ångström": "Angstrom", "Ελένη": "Ελενη", "ёж": "еж", "øß": "øß"},
    )


def test_lead_artist_key_strips_featured_artists(spark):
    expected = {
        "a feat b ft c": "a",
        "a ft": "a",
        "feat a": "feat a",
        "a feather": "a feather",
        "ft ft b": "ft",
    }
    assert_column_outputs(spark, names.lead_artist_key, expected)


def test_song_key_requires_non_empty_artist_and_title_keys(spark):
    assert_column_outputs(
        spark,
        lambda title: names.song_key(lit("Orb"), title),
        {"Glów": "orb/glow", "(x)": "", None: None},
    )
    assert_column_outputs(
        spark, lambda artist: names.song_key(artist, lit("Glow")), {"!": "", None: None}
    )


def test_isrc_is_normalized_and_validated(spark):
    invalid = ["", "XXAB1230000", "1XAB12300001", "XXAB12300001\n", "ßAB12300001", None]
    assert_column_outputs(
        spark,
        names.valid_isrc,
        {"xx-ab1 23-00001": "XXAB12300001"} | dict.fromkeys(invalid),
    )


def test_csv_parsing_rejects_malformed_records(spark):
    long_field = 'x""' * 20_000
    valid = {
        "a,,c\\": ["a", "", "c\\"],
        '"a,b","say ""hi""","two\nlines"': ["a,b", 'say "hi"', "two\nlines"],
        '"","""",': ["", '"', ""],
        f'"{long_field}",b,c': ['x"' * 20_000, "b", "c"],
    }
    invalid = [
        None,
        "",
        "a,b",
        "a,b,c,d",
        'a,b"b,c',
        '"a"x,b,c',
        ' "a",b,c',
        'a,b,"c',
        "a\nb,c,d",
    ]

    def parse_fields(line):
        return when(
            csv_records.is_valid_record(line, 3), csv_records.split_record(line)
        )

    assert_column_outputs(spark, parse_fields, valid | dict.fromkeys(invalid))


def test_json_parsing_requires_single_complete_document(spark):
    valid = {' {"a": 1}\n': '{"a":1}', "[]": "[]", "7": "7"}
    invalid = [
        None,
        "",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "[1]]",
        "[[1]",
    ]
    assert_column_outputs(
        spark,
        lambda text: to_json(json_values.parse_document(spark, text)),
        valid | dict.fromkeys(invalid),
    )


def test_as_number_accepts_only_json_numbers(spark):
    expected = {
        "0.10": 0.1,
        "3": 3.0,
        "1e-7": 1e-7,
        '"0.5"': None,
        "true": None,
        "[1]": None,
        "null": None,
    }
    assert_column_outputs(
        spark,
        lambda text: json_values.as_number(json_values.parse_document(spark, text)),
        expected,
    )


def test_statistics_are_null_where_undefined(spark):
    rows = [
        ("line", 1.0, 2.0),
        ("line", 3.0, 6.0),
        ("single", 1.0, 1.0),
        ("single", 2.0, None),
        ("single", None, 2.0),
    ]
    rows += [("constant", 0.1, float(y)) for y in range(50)]
    df = create_local_df(
        spark, rows, schema(case=TEXT, x=DOUBLE, y=DOUBLE)
    ).repartition(7)
    x, y = col("x"), col("y")
    result_df = df.groupBy("case").agg(
        statistics.correlation(x, y), statistics.slope(x, y)
    )
    assert collect_sorted_rows(result_df) == [
        ("constant", None, None),
        ("line", 1.0, 2.0),
        ("single", None, None),
    ]


def test_empty_string_and_nan_are_not_null(spark):
    df = create_local_df(
        spark,
        [("", float("nan")), ("a", None), (None, None)],
        schema(text=TEXT, number=DOUBLE),
    )
    flags_df = df.select(all_not_null("text", "number"), any_not_null("text", "number"))
    assert collect_sorted_rows(flags_df) == [
        (False, False),
        (False, True),
        (True, True),
    ]
