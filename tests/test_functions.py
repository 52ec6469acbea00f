"""Test the parsing, money and timestamp column functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, collect_sorted_rows, utc
from tillhouse.functions import instants, money, parsing
from tillhouse.functions.columns import join_with_commas, differing_fields

VALID_NUMBERS = {
    "4.5": "4.5",
    " +4.50 ": "4.5",
    "-.75": "-0.75",
    "3.": "3",
    "007": "7",
    "1e1": "10",
    "9.399000E+01": "93.99",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "5e-5": "0.0001",
    "0.0000499999999999999999999999999999999999999999": "0",
    "99999999999999.9999": "99999999999999.9999",
    "0" * 60 + "1": "1",
    "0e999": "0",
    "1e-999999999": "0",
    "1e-99999999999999999999": "0",
}
INVALID_NUMBERS = [
    "99999999999999.99995",
    "1e14",
    "1e999999999",
    "1e99999999999999999999",
    "9" * 60,
]
INVALID_NUMBERS += [
    ".",
    "-",
    "1e",
    "1.2.3",
    "1,000",
    "$4",
    "inf",
    "NaN",
    "1d",
    "0x1",
    "\t1",
    "1\n",
]
INVALID_NUMBERS += [
    "1e2147483647",
    "12e2147483646",
    "-1e2147483647",
    "1 2",
    "\u0663",
    "",
    None,
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def apply_parser(parser, texts):
        df = make_df(spark, "text string", [(text,) for text in texts])
        return dict(collect_sorted_rows(df.select("text", parser(col("text")))))

    return apply_parser


def test_only_exact_missing_tokens_parse_as_null(read):
    non_null_texts = [" ", "na", "NA ", "Null", "NONE", "0"]
    expected = {
        **dict.fromkeys(parsing.MISSING_TOKENS),
        **{text: text for text in non_null_texts},
    }
    assert read(parsing.as_text, expected) == expected


def test_parses_numbers(read):
    expected = {
        **{text: Decimal(n) for text, n in VALID_NUMBERS.items()},
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert read(parsing.as_number, expected) == expected


def test_parses_dates(read):
    valid_dates = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29T23:30:00-05:00",
        "2024-02-29 any\ntext",
    ]
    invalid_dates = [
        "2026-02-29",
        "2024-2-29",
        "20240229",
        "2024-02",
        "2024-02-29x",
        "2024-02-29\n",
    ]
    expected = {
        **dict.fromkeys(valid_dates, date(2024, 2, 29)),
        **dict.fromkeys([*invalid_dates, None]),
    }
    assert read(parsing.as_date, expected) == expected


def test_date_parser_accepts_only_years_1678_to_2261(read):
    parsed_dates = read(
        parsing.as_date, [f"{year:04d}-06-01" for year in range(10_000)]
    )
    assert sorted(day.year for day in parsed_dates.values() if day) == list(
        range(1678, 2262)
    )


def test_parses_timestamps(read):
    expected = {
        "2026-03-08": utc("2026-03-08"),
        "2026-03-08 02:30:00": utc("2026-03-08 02:30"),
        " 2026-03-08T02:30:00.5Z ": utc("2026-03-08 02:30:00.500"),
        "2026-03-08 21:00:00.000001-05:00": utc("2026-03-09 02:00:00.000001"),
        "2026-03-08 18:00:00+18:00": utc("2026-03-08"),
        "1678-01-01": utc("1678-01-01"),
        "2026-03-08 00:00:00+18:01": None,
        "2026-03-08 24:00:00": None,
        "2026-03-08 02:30": None,
        "2026-03-08 02:30:00.1234567": None,
        "2026-03-08Z": None,
        "2026-02-30": None,
        "NaT": None,
    }
    assert read(parsing.as_instant, expected) == expected


def test_parses_boolean_flags(read):
    expected = dict.fromkeys(["true", "TRUE", "tRue", "1"], True)
    expected |= dict.fromkeys(["yes", "t", "1.0", "True ", "0", "", None], False)
    assert read(parsing.as_flag, expected) == expected


def test_case_folding_preserves_non_ascii_letters(read):
    assert read(parsing.fold_ascii, [" \u00c9MAIL\t "]) == {
        " \u00c9MAIL\t ": "\u00c9mail\t"
    }


@pytest.mark.parametrize(
    ("amount", "count", "mean"),
    [
        ("357.98", 4, Decimal("89.50")),
        ("-357.98", 4, Decimal("-89.50")),
        ("4.99999999", 1000, Decimal("0.00")),
        ("-4.99999999", 1000, Decimal("0.00")),
        (
            "123456789012345678901234567.895",
            1,
            Decimal("123456789012345678901234567.90"),
        ),
        ("0", 0, None),
    ],
)
def test_mean_to_cents_avoids_double_rounding(spark, amount, count, mean):
    df = make_df(
        spark, "amount decimal(38,8), count bigint", [(Decimal(amount), count)]
    )
    assert collect_sorted_rows(
        df.select(money.mean_to_cents(col("amount"), col("count")))
    ) == [(mean,)]


def test_exceeds_percentage_is_false_at_exact_threshold(spark):
    counts = [(0, 0), (7, 1000), (8, 1000), (7 * 10**15 + 1, 10**18)]
    exceeds_threshold = money.exceeds_percentage(col("part"), col("whole"), 0.7)
    df = make_df(spark, "part bigint, whole bigint", counts)
    assert collect_sorted_rows(df.filter(exceeds_threshold)) == counts[2:]


def test_utc_date_floor_and_ceiling(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2026-07-01",
        "2026-07-01 00:00:00.000001",
    ]
    df = make_df(spark, "at timestamp", [(utc(ts),) for ts in timestamps])
    ts_col = col("at")
    assert collect_sorted_rows(
        df.select(instants.utc_date(ts_col), instants.ceil_to_utc_date(ts_col))
    ) == [
        (date(1969, 12, 31), date(1970, 1, 1)),
        (date(2026, 7, 1), date(2026, 7, 1)),
        (date(2026, 7, 1), date(2026, 7, 2)),
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        instants.timestamp_literal(datetime(2026, 7, 1))


def test_differing_fields_uses_null_safe_equality(spark):
    struct_type = "struct<a string, b string, c string>"
    pairs = [
        ((None, "x", "y"), (None, None, "Y")),
        ((None, "x", "y"), (None, "x", "y")),
    ]
    changed_fields = join_with_commas(
        differing_fields(col("old"), col("new"), ["c", "a", "b"])
    )
    df = make_df(spark, f"old {struct_type}, new {struct_type}", pairs)
    assert collect_sorted_rows(df.select(changed_fields)) == [(None,), ("c,b",)]
