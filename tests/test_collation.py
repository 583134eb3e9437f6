"""Tests for case- and accent-insensitive comparison in filters, joins and constraints."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import normalize_text
from tablewright.jobs.loading.collated import employee_collated_load
from tablewright.jobs.reports.staffing import last_name_spellings
from tablewright.model.rules import ReferentialAction, ForeignKey, Unique
from tablewright.operators import constraints
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset, employee


def test_normalize_text_equates_decomposed_and_case_variants(frame):
    letters = [
        chr(code_point)
        for code_point in range(0x30000)
        if unicodedata.category(chr(code_point)).startswith("L")
    ]
    pairs = [(letter, unicodedata.normalize("NFD", letter)) for letter in letters]
    pairs += [
        (letter, variant)
        for letter in letters
        for variant in (letter.lower(), letter.upper())
        if len(variant) == 1
    ]
    variants_df = frame(
        "one string, other string",
        [(letter, variant) for letter, variant in pairs if letter != variant],
    )
    assert (
        variants_df.where(
            normalize_text(F.col("one")) != normalize_text(F.col("other"))
        ).collect()
        == []
    )
    hangul_df = variants_df.where("one BETWEEN '가' AND '힣'")
    assert hangul_df.select(normalize_text(F.col("one"))).distinct().count() == 11_172


def test_unique_and_foreign_keys_support_normalized_comparison(frame):
    people = [
        ("zoë", "Réd "),
        ("ZOE ", " red"),
        ("zoey", None),
        (None, "RED"),
        (None, "ø"),
    ]
    people_df = frame("mail string, team string", people)
    tables = {
        "people": people_df,
        "teams": frame("name string", [("red",), ("Red",), ("o",)]),
    }
    team_fk = ForeignKey(
        "people", ("team",), "teams", ("name",), to_key=True, folded=True
    )
    rules = {
        "mail": Unique(("mail",), folded=True),
        "exact": Unique(("mail",)),
        "team": team_fk,
    }
    flagged_df = constraints.flag_violations(people_df, rules, tables).select(
        "team", F.array_join("broken_rules", ",")
    )
    assert to_multiset(flagged_df) == to_multiset(
        [
            ("Réd ", "mail"),
            (" red", "mail,team"),
            (None, ""),
            ("RED", ""),
            ("ø", "team"),
        ]
    )
    assert to_multiset(
        constraints.find_key_violations(people_df, rules["mail"])
    ) == to_multiset([("zoe", 2, "duplicate")])
    assert to_multiset(constraints.find_orphans(tables, team_fk)) == to_multiset(
        [("ZOE ", " red"), (None, "ø")]
    )
    with pytest.raises(ValueError, match="only restrict"):
        team_fk.when_deleted(ReferentialAction.CASCADE)


def test_collated_load_preserves_spelling_and_counts_rejected_rows_in_duplicate_check(
    spark, deliver, output_dir, recording
):
    employees = [
        employee(1, email="Ann", job_id=" SW_DEV", last_name="Núñez"),
        employee(2, email="ánn  ", last_name="Nunez"),
        employee(3, email=" ann", job_id="sw_dév ", last_name="NÚÑEZ "),
        employee(4, email="a-nn"),
    ]
    input_dir = deliver(
        employees=employees,
        jobs=[("sw_dev", "Coder", 1, 2), ("SW_DEV", "Developer", 1, 2)],
    )
    with recording() as metrics:
        result = to_multiset(
            employee_collated_load(spark, input_dir, output_dir, last_name="nuñez")
        )
        assert to_multiset(last_name_spellings(spark, input_dir)) == to_multiset(
            [(1, "Núñez", 3, 3), (4, "Doe", 1, 1)]
        )
    assert not re.search("'nodeName': '\\w*(Python|Pandas|Arrow)", str(metrics.plans))
    assert result == to_multiset(
        [
            (1, None, 1, "unknown_job", False),
            (2, "SW_DEV", 1, "duplicate_email", False),
            (3, "SW_DEV", 3, "loaded", True),
            (4, "SW_DEV", 4, "loaded", False),
        ]
    )
    snapshot = VersionedOutput(spark, output_dir).latest()
    assert to_multiset(
        snapshot.read("employees").select("email", "job_id")
    ) == to_multiset([(" ann", "sw_dév "), ("a-nn", "SW_DEV")])
    assert to_multiset(
        snapshot.read("employees_refused").select("email", "status")
    ) == to_multiset([("Ann", "unknown_job"), ("ánn  ", "duplicate_email")])
