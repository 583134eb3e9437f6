from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.money import raise_allowed
from tablewright.functions.text import normalize_text
from tests.support import to_multiset


def test_parse_date_accepts_only_valid_dates_in_exact_format(frame):
    valid_dates = {
        "07-MAR-1994": date(1994, 3, 7),
        "13-Jan-1993": date(1993, 1, 13),
        "29-feb-2000": date(2000, 2, 29),
    }
    # Malformed on purpose.
    invalid_dates = [
        "29-FEB-1900",
        "30-FEB-1994",
        "00-MAR-1994",
        "7-MAR-1994",
        "07-MAR-94",
        "07-MARCH-1994",
    ]
    invalid_dates += [
        "07-XYZ-1994",
        "07-MAR-0000",
        " 07-MAR-1994",
        "07-MAR-1994\n",
        "1994-03-07",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    df = frame("text string", [(text,) for text in expected])
    assert dict(df.withColumn("day", parse_date(F.col("text"))).collect()) == expected


def test_raise_must_be_non_negative_and_under_ten_percent(frame):
    expected = {
        "90": True,
        "110": False,
        "-10": False,
        "100": False,
        "99.99": True,
        "0": True,
        "-0.5": False,
    }
    df = frame(
        "salary decimal(8,2), delta decimal(12,2)",
        [(1000, delta) for delta in expected],
    )
    result_df = df.select("delta", raise_allowed(F.col("salary"), F.col("delta")))
    assert dict(result_df.collect()) == {
        Decimal(delta): is_allowed for delta, is_allowed in expected.items()
    }


def test_raise_allowed_matches_reference_at_boundary_values(frame):
    def reference_raise_allowed(salary, delta):
        if salary is None or delta is None or delta < 0 or int(salary) == 0:
            return False
        return 100 * int(delta) / int(salary) < 10

    amounts = [
        None,
        *map(
            Decimal,
            "-500 -1.01 -1 -0.99 0 0.99 1 9.99 10 10.99 11 100.99 101 999999.99".split(),
        ),
    ]
    pairs = [(salary, delta) for salary in amounts for delta in amounts]
    df = frame("salary decimal(8,2), delta decimal(12,2)", pairs)
    result_df = df.withColumn("allowed", raise_allowed(F.col("salary"), F.col("delta")))
    assert to_multiset(result_df) == to_multiset(
        (*pair, reference_raise_allowed(*pair)) for pair in pairs
    )


def test_normalize_text_ignores_only_case_accents_and_trailing_spaces(frame):
    groups = [
        ["Mervan", "MERVAN  ", "Mérvañ", "Mérvan"],
        [" Mervan"],
        ["Mer-van"],
        ["Mervan\t"],
        ["Мерван", "МЕРВАН"],
        ["Зайцев", "Заицев"],
        ["Οδός", "ΟΔΟΣ"],
        ["김", "김"],
        ["たなか"],
        ["タナカ"],
        ["", " "],
    ]
    names_df = frame("name string", [(name,) for group in groups for name in group])
    grouped_df = names_df.groupBy(normalize_text(F.col("name")).alias("key")).agg(
        F.collect_list("name")
    )
    assert sorted(sorted(row[1]) for row in grouped_df.collect()) == sorted(
        map(sorted, groups)
    )
