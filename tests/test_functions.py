"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitrating.functions.context import entity_version, financial_id, is_blank, statement_ids
from pitrating.functions.formatting import (
    compat_amount,
    compat_amount_text,
    day_month_year,
    expire_review,
    figure_time,
    normalize_grade,
    placeholder_time,
    truncated_amount,
)
from pitrating.functions.parsing import flag_value, to_int, to_long
from pitrating.plans.formats import render_amounts


def _one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [row[0] for row in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    values = [" 0012 ", "+7", "-3", "1.5", "", "N/A", None, "\t5\n", "99999999999999999999", "12 34", "00"]
    assert _one_column(spark, values, "string", to_long) == [12, 7, -3, None, None, None, None, 5, None, None, 0]
    assert _one_column(spark, ["2147483647", "2147483648", " -2147483648"], "string", to_int) == [
        2147483647, None, -2147483648,
    ]


def test_flags(spark):
    values = ["TRUE", " true", "on", "Y", "1", "0", "off", "No", "F", "maybe", "", None]
    assert _one_column(spark, values, "string", flag_value) == [
        True, True, True, True, True, False, False, False, False, None, None, None,
    ]


# (context, financial id, entity version, statement ids, blank); made-up references.
CONTEXT_CASES = [
    ("10:1;3#x#101:1;102:2", 10, 3, [101, 102], False),
    ("10:1;3#101:1;junk;101:2", 10, 3, [101], False),
    ("10:1;3#x#", 10, 3, [], False),
    ("10:1;3#x#101:1;1x:2", 10, 3, [], False),
    ("10:1;#x#101:1", 10, 0, [101], False),
    ("10:1;3", 10, 0, [10], False),
    ("7#101:1", 0, 7, [101], False),
    ("7#101:1;102:1", 0, 0, [101, 102], False),
    ("bad", 0, 0, [], False),
    (" ", 0, 0, [], False),
    ("", 0, None, [], True),
    ("###", 0, None, [], True),
    (" 10 :1; 3 #x#101:1", 10, 3, [101], False),
    ("10:1;3#x#:1", 10, 3, [], False),
    ("10:1;3#x#101:1;101:2;101:3", 10, 3, [101], False),
]


@pytest.mark.parametrize("ctx, fin, version, ids, blank", CONTEXT_CASES)
def test_context_decoding(spark, ctx, fin, version, ids, blank):
    row = (
        spark.createDataFrame([(ctx,)], "c string")
        .select(
            financial_id("c").alias("fin"),
            entity_version("c").alias("version"),
            statement_ids("c").alias("ids"),
            is_blank("c").alias("blank"),
        )
        .first()
    )
    assert (row.fin, row.version, list(row.ids), row.blank) == (fin, version, ids, blank)


def test_null_context(spark):
    row = spark.createDataFrame([(None,)], "c string").select(
        financial_id("c").alias("fin"), entity_version("c").alias("version"),
        statement_ids("c").alias("ids"), is_blank("c").alias("blank"),
    ).first()
    assert (row.fin, row.version, row.ids, row.blank) == (0, None, None, True)


def test_normalize_grade(spark):
    values = ["3B", "10", "NR", None, " 3B", "٣C", "wd", "7+", ""]
    assert _one_column(spark, values, "string", normalize_grade) == [
        "3", "1", "NR", "", " 3B", "٣", "wd", "7", "",
    ]


def test_truncated_amount(spark):
    values = [
        Decimal("1234.567"), Decimal("-1234.567"), Decimal("1234.500"), Decimal("1200"), Decimal("0"),
        Decimal("-0.001"), Decimal("50"), None, Decimal("315149107.469"), Decimal("-0.019"), Decimal("0.05"),
    ]
    assert _one_column(spark, values, "decimal(18,3)", truncated_amount) == [
        "1234.56", "-1234.56", "1234.50", "1200.00", "0.00", "0.00", "50.00", None, "315149107.46", "-0.01", "0.05",
    ]
    assert _one_column(spark, [Decimal("1.2345")], "decimal(18,4)", truncated_amount) == ["1.23"]


def test_compat_amount(spark):
    values = [Decimal("1234.567"), Decimal("-1234.567"), Decimal("1200"), Decimal("0"), Decimal("-0.001"), None]
    assert _one_column(spark, values, "decimal(18,3)", compat_amount) == [
        "1234.56", "-1234.56", "1200.00", "0.00", "-0.00", None,
    ]


def test_compat_amount_text(spark):
    values = ["1234.567", "-1234.567", "1234.5", "1200.00", "0.00", "-0.001", "1.2345", "1200", "50", "0", None]
    assert _one_column(spark, values, "string", compat_amount_text) == [
        "1234.56", "-1234.56", "1234.50", "1200.00", "0.00", "-0.00", "1.234", "120", "5.00", None, None,
    ]


def test_time_styles(spark):
    times = [dt.datetime(2024, 1, 5, 10, 0, 0, 120500), dt.datetime(2024, 1, 5, 10, 0, 0), dt.datetime(2024, 1, 5, 23, 59, 59, 1)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select(figure_time("t"), placeholder_time("t"), day_month_year("t")).collect()
    assert [tuple(r) for r in rows] == [
        ("2024-01-05 10:00:00.1205", "2024-01-05 10:00:00.120500", "05-01-2024"),
        ("2024-01-05 10:00:00", "2024-01-05 10:00:00.000000", "05-01-2024"),
        ("2024-01-05 23:59:59.000001", "2024-01-05 23:59:59.000001", "05-01-2024"),
    ]


def test_expire_review(spark):
    today = dt.date(2025, 3, 4)
    times = [dt.datetime(2025, 3, 4, 23, 0), dt.datetime(2025, 3, 5, 0, 0), dt.datetime(2020, 1, 1), None]
    assert _one_column(spark, times, "timestamp_ntz", lambda c: expire_review(c, today)) == [
        "", "05-03-2025", "", None,
    ]


def test_time_styles_ignore_the_session_time_zone(spark):
    # 02:34 on 2021-03-14 does not exist in New York (clocks jump from 02:00 to 03:00).
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 34, 45, 90038),)], "t timestamp_ntz")
        row = df.select(
            figure_time("t"), placeholder_time("t"), day_month_year("t"), expire_review("t", dt.date(2021, 3, 13))
        ).first()
        assert tuple(row) == (
            "2021-03-14 02:34:45.090038", "2021-03-14 02:34:45.090038", "14-03-2021", "14-03-2021",
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


_WS = " \t\n\x0b\f\r"


def _int32(text):
    body = text.strip(_WS)
    digits = body[1:] if body[:1] in "+-" else body
    if not digits or not digits.isascii() or not digits.isdigit():
        return None
    value = int(body)
    return value if -(2**31) <= value < 2**31 else None


def _decode(ctx):
    """The decoding rules written plainly, one string at a time."""
    blank = ctx is None or ctx in ("", "###")
    colon = -1 if ctx is None else ctx.find(":")
    fin = _int32(ctx[:colon]) if colon >= 0 else None
    if blank:
        version = None
    else:
        rest = ctx[ctx.find(";") + 1:] if ";" in ctx else ctx
        hash_pos = rest.find("#")
        version = _int32(rest[:hash_pos]) if hash_pos >= 0 else None
        version = 0 if version is None else version
    if ctx is None:
        ids = None
    else:
        texts = [p.split(":", 1)[0] for p in ctx.rsplit("#", 1)[-1].split(";") if ":" in p]
        values = [_int32(t) for t in texts]
        ids = [] if any(v is None for v in values) else list(dict.fromkeys(values))
    return (0 if fin is None else fin, version, ids, blank)


def test_context_decoding_matches_plain_rules_on_random_text(spark):
    rng = random.Random(17)
    alphabet = "0123456789:;#  -+x\t"
    contexts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 24))) for _ in range(600)]
    contexts += ["99999999999:1;3#0#1:1", "1:1;2147483648#0#5:1", "###", "", None]
    df = spark.createDataFrame([(c,) for c in contexts], "c string")
    rows = df.select(
        "c", financial_id("c").alias("fin"), entity_version("c").alias("version"),
        statement_ids("c").alias("ids"), is_blank("c").alias("blank"),
    ).collect()
    for row in rows:
        got = (row.fin, row.version, None if row.ids is None else list(row.ids), row.blank)
        assert got == _decode(row.c), repr(row.c)


def test_render_amounts_modes(spark):
    df = spark.createDataFrame([(Decimal("1200"), Decimal("-0.001"))], "a decimal(18,3), b decimal(18,3)")
    truncated = render_amounts(df, ("a", "b")).select("a_text", "b_text").first()
    compat = render_amounts(df, ("a", "b"), mode="compat").select("a_text", "b_text").first()
    assert tuple(truncated) == ("1200.00", "0.00") and tuple(compat) == ("1200.00", "-0.00")
    with pytest.raises(ValueError):
        render_amounts(df, ("a",), mode="round")
