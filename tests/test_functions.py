import random
from decimal import Decimal

from pyspark.sql.functions import col

from linkrank.functions.iris import (
    composed,
    host_of,
    lower_case_origin,
    percent_decoded,
)
from linkrank.functions.numerals import numeral
from linkrank.functions.terms import as_iri
from linkrank.operators.triples import add_term_columns
from tests.support import collect_by_key, make_df


def apply_column_function(spark, function, inputs, data_type="string"):
    input_df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return collect_by_key(input_df.withColumn("result", function(col("value"))))


def test_add_term_columns_parses_term_components(spark):
    invalid = ("invalid", None, None, None)
    expected = {
        "<http://x/a>": ("iri", "http://x/a", None, None),
        "<>": ("iri", "", None, None),
        "_:b.1-x": ("blank", "b.1-x", None, None),
        '""': ("literal", "", None, None),
        '"say "hi"\n"@en-GB': ("literal", 'say "hi"\n', "en-GB", None),
        '"4"^^<int>': ("literal", "4", None, "int"),
        '"a"@en"': ("literal", 'a"@en', None, None),
        **dict.fromkeys(
            [
                "",
                "<",
                '"',
                "bare",
                "_:",
                "_:a.",
                "_:é",
                '"x"@',
                '"x"@en\n',
                '"x"^^int',
                " <a>",
            ],
            invalid,
        ),
    }
    assert (
        collect_by_key(
            add_term_columns(
                make_df(spark, [(term,) for term in expected], "term string"), "term"
            )
        )
        == expected
    )


def test_as_iri_converts_any_term(spark):
    expected = {
        "<a>": "<a>",
        "_:b": "<b>",
        '"a "b""@en': '<a "b">',
        "bare": "<bare>",
        '"open': '<"open>',
        "": "<>",
    }
    assert apply_column_function(spark, as_iri, expected) == expected


def test_host_of_extracts_host_from_http_iris(spark):
    expected = {
        "<http://Ä.Example:80/a>": "Ä.example:80",
        "<https://a?b>": "a",
        "<http://a": "a",
        **dict.fromkeys(["<HTTP://a/>", "<http:///a>", '"http://a"', "<ftp://a>"]),
    }
    assert apply_column_function(spark, host_of, expected) == expected


def test_only_scheme_and_host_are_lower_cased(spark):
    expected = {
        "HTTP://ÄB.Example/Path/X": "http://Äb.example/Path/X",
        "HTTP://HOST": "http://host",
    }
    assert apply_column_function(spark, lower_case_origin, expected) == expected


def test_percent_escapes_are_decoded_once_and_only_if_valid(spark):
    expected = {"%C3%a9": "é", "%2541": "%41", "%C3%A9%FF-%41": "%C3%A9%FF-A"}
    expected |= {unchanged: unchanged for unchanged in ("5%+%zz%", "%ED%A0%80")}
    assert apply_column_function(spark, percent_decoded, expected) == expected


def test_composed_applies_nfc_normalization(spark):
    expected = {
        "e\u0301": "\u00e9",
        "\u1112\u1161\u11ab": "\ud55c",
        "\ufb01": "\ufb01",
        "plain": "plain",
    }
    assert apply_column_function(spark, composed, expected) == expected


def test_numeral_uses_scientific_notation_for_small_and_large_values(spark):
    expected = {
        0.575: "0.575",
        2.0: "2.0",
        0.001: "0.001",
        1e-4: "1.0E-4",
        9999999.0: "9999999.0",
        1.25e7: "1.25E7",
    }
    expected |= {2e23: "2.0E23", 2.0**-44: "5.684341886080802E-14", 5e-324: "5.0E-324"}
    assert apply_column_function(spark, numeral, expected, "double") == expected


def test_numeral_round_trips_with_fewest_digits(spark):
    def count_significant_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    rng = random.Random(1)
    scores = {10 ** rng.uniform(-30, 30) for _ in range(5_000)} | {
        2.0**power for power in range(-200, 200)
    }
    for score, text in apply_column_function(spark, numeral, scores, "double").items():
        assert float(text) == score
        assert count_significant_digits(text) == count_significant_digits(repr(score))
