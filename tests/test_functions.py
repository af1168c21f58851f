"""Test column expressions on synthetic edge cases and against Python reference implementations on generated text."""

import csv
import re
import unicodedata
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sirena.functions import codes, dates, text
from sirena.functions.measures import percentage
from sirena.session import settings_applied

hypothesis_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def texts(alphabet):
    return st.lists(
        st.text(alphabet, min_size=1, max_size=8),
        min_size=150,
        max_size=150,
        unique=True,
    )


def evaluate(spark, function, values) -> dict:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    return dict(df.select("value", function("value")).collect())


EXAMPLES = {
    text.normalize_name: {
        "  CAÑAR ": "canar",
        "Los\t\xa0Ríos": "los rios",
        "n\u0303": "n",
        "GRAL. PEÑA": "gral. pena",
        " \u2003\x1f": "",
        "Straße ÆŒØ 1º 2ª “a” ‘b’": "strasse aeoeo 1o 2a \"a\" 'b'",
        "İǼ": "iae",
        "МИР 東": "мир 東",
        None: None,
    },
    text.usable_name: {
        "0": None,
        " Zona  No Delimitada": None,
        "00": "00",
        "": "",
        None: None,
    },
    text.is_usable_name: {
        "0": False,
        "\t0\u0301 ": False,
        "ZÓNA\xa0Nº DELIMITADª": False,
        None: False,
        "zona": True,
        "00": True,
        "": True,
    },
    codes.clean_code: {
        "10150.0": "10150",
        "10150.00": "10150.00",
        "10150.0 ": "10150.0",
        "1.0\n": "1.0",
        None: None,
    },
    codes.repair_code: {
        "10150": "010150",
        "\xa01.0": "000001",
        "ab1": "ab1",
        "1234567": "1234567",
        "٣": "٣",
        " ": "",
    },
    codes.join_key: {
        "10150.0": "010150",
        "ab1": "000ab1",
        "1234567": "1234567",
        "": "000000",
        None: None,
    },
    codes.inherited_code: {"000nan": None, "nan": None, "10150.0": "010150"},
    codes.code_as_integer: {
        "010150": 10150,
        "-7": -7,
        "000nan": None,
        "10150.0": None,
        " 1": None,
        "9" * 19: None,
    },
    codes.code_as_number: {
        "10150.7": 10150,
        "-0.5": 0,
        "0" * 30 + "1": 1,
        "1.": None,
        "1e3": None,
        "nan": None,
    },
    dates.parse_incident_date: {
        "1/7/2021": datetime(2021, 7, 1),
        " 13-07-2021 4:05 ": datetime(2021, 7, 13, 4, 5),
        "2021-07-01T23:59:59": datetime(2021, 7, 1, 23, 59, 59),
        "5/9/2021 0:30": datetime(2021, 9, 5, 0, 30),
        **dict.fromkeys(
            [
                "31/02/2021",
                "1/7/21",
                "1/7-2021",
                "2021-7-1",
                "1/7/2021T10:00",
                "1/7/2021 24:00",
            ]
        ),
        **dict.fromkeys(
            [
                "1/7/2021 1:60",
                "1/7/2021 1:00:60",
                "1/7/2021\n",
                "1/1/0000",
                "2021",
                "now",
                "-",
                "",
                None,
            ]
        ),
    },
    dates.parse_iso_date: {
        "2021-09-05": datetime(2021, 9, 5),
        "2021-09-05 10:00": None,
        "2021-02-30": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES)
def test_edge_cases(spark, function, ansi):
    with settings_applied(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, EXAMPLES[function]) == EXAMPLES[function]


LATIN = st.characters(min_codepoint=0xA0, max_codepoint=0x24F)


@hypothesis_settings
@given(values=texts(st.sampled_from("aZ0.  \t\xa0\u2028\x85\u0301") | LATIN))
def test_normalize_name_matches_unicode_decomposition(spark, values):
    transliterations = str.maketrans(
        {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "º": "o", "ª": "a"}
    )

    def normalize(name):
        decomposed = unicodedata.normalize("NFD", " ".join(name.split()).lower())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).translate(transliterations)

    assert evaluate(spark, text.normalize_name, values) == {
        value: normalize(value) for value in values
    }


def test_composed_and_decomposed_characters_normalize_identically_across_scripts(spark):
    expected = {
        "Йά": "иα",
        "и\u0306Α\u0301": "иα",
        "が": "か",
        "한": "한",
        "\U0001109a": "\U00011099",
    }
    assert evaluate(spark, text.normalize_name, expected) == expected


@hypothesis_settings
@given(values=texts("0019.. a\t"))
def test_code_normalization_fast_path_matches_general_case(spark, values):
    cleaned = {value: value.removesuffix(".0").strip() for value in values}
    assert evaluate(spark, codes.join_key, values) == {
        value: code.rjust(6, "0") for value, code in cleaned.items()
    }
    assert evaluate(spark, codes.repair_code, values) == {
        value: code.rjust(6, "0") if re.fullmatch("[0-9]+", code) else code
        for value, code in cleaned.items()
    }


def test_percentage_rounds_half_to_even(spark):
    cases = [
        (1, 3, 33.33),
        (1, 800, 0.12),
        (3, 800, 0.38),
        (203, 20000, 1.02),
        (0, 0, 0.0),
    ]
    ratios_df = spark.createDataFrame(cases, "part long, whole long, expected double")
    assert (
        ratios_df.select("part", "whole", percentage("part", "whole")).collect()
        == cases
    )


def test_local_times_ignore_daylight_saving(spark):
    in_dst_gap, after_dst_gap = (
        lit(time).cast("timestamp_ntz")
        for time in ("2021-09-05 00:30:00", "2021-09-05 02:30:00.9")
    )
    delays = [
        dates.seconds_between(in_dst_gap, after_dst_gap),
        dates.seconds_between(after_dst_gap, in_dst_gap),
    ]
    columns = [*dates.calendar_parts(in_dst_gap).values(), *delays]
    assert spark.range(1).select(columns).first() == (
        2021,
        9,
        0,
        6,
        "2021-09",
        7200,
        -7200,
    )


def test_dates_parsed_with_custom_patterns_are_preserved_by_cleaning(spark):
    def parse(value):
        return dates.parse_incident_date(
            dates.parse_date_with_patterns(value, ["d.M.yy H:mm", "yyyyMMdd"])
        )

    expected = {
        "5.9.21 0:30": datetime(2021, 9, 5, 0, 30),
        "19690701": datetime(1969, 7, 1),
        "soon": None,
    }
    assert evaluate(spark, parse, expected) == expected


def test_place_label_is_null_when_parish_is_null(spark):
    labels = evaluate(
        spark,
        lambda parish: text.place_label(parish, lit("altamar")),
        ["la pena", None],
    )
    assert labels == {"la pena": "la pena (altamar)", None: None}
