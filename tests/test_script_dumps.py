"""Tests for loading SQL dumps with backslash escapes and user-defined schemas. All scripts are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tablewright.cli import main
from tablewright.jobs.loading.scripts import hr_dump_and_restore, load_script_tables
from tablewright.sources import statements
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset

ESCAPE_SEQUENCES = {
    "'": ["''", r"\'"],
    '"': ['"', r"\""],
    "\\": ["\\\\"],
    "\n": ["\n", r"\n", "\\\n"],
    "\0": [r"\0"],
    "\x1a": [r"\Z"],
    "(": ["(", r"\("],
    "😀": ["😀", "\\😀"],
    r"\%": [r"\%"],
} | {token: [token] for token in ("n", ";", "),(", "/*", "-- ", "$$", "`")}

MYSQL_DUMP = r"""/*!40101 SET NAMES utf8mb4 */;
LOCK TABLES `Tickets` WRITE;
INSERT INTO `Tickets` VALUES (1,'it\'s open',TRUE,1e-20,'2024-03-04 10:00:00.5'),(2,'C:\\',0,'-0.5',DATE '2024-03-05');
INSERT INTO tickets (opened, `row`, id) VALUES (TIMESTAMP '2024-03-06 01:02:03', 'f', 3);
INSERT INTO tickets (id, opened) VALUES (4, '2024-03-04 10:00:00'), (5, '10:00:00');
INSERT INTO tickets (id, `row`) VALUES (6, 'perhaps');
INSERT INTO tickets (id) VALUES (TRUE);
INSERT INTO tags VALUES ('x');
INSERT INTO others VALUES (1);
UNLOCK TABLES;
"""


def test_escaped_strings_round_trip_across_input_splits(
    spark, tmp_path, output_dir, setting, monkeypatch
):
    setting("spark.sql.files.maxPartitionBytes", 1_500)
    monkeypatch.setattr(statements, "STRETCH_BYTES", 200)
    rng = random.Random(5)
    token_lists = [
        rng.choices(
            list(ESCAPE_SEQUENCES), k=rng.choice([0, 1, 2, 8, 30] * 10 + [1_500])
        )
        for _ in range(300)
    ]
    escaped_texts = [
        "".join(rng.choice(ESCAPE_SEQUENCES[token]) for token in tokens)
        for tokens in token_lists
    ]
    rows = [f"({row_id},'{text}')" for row_id, text in enumerate(escaped_texts)]
    values_clauses = [*rows[:100], ",".join(rows[100:])]
    (tmp_path / "dump.sql").write_bytes(
        "".join(
            f"INSERT INTO notes VALUES {clause};" for clause in values_clauses
        ).encode()
    )
    tables = {"notes": "id int, body string"}
    counts_df = load_script_tables(
        spark,
        str(tmp_path / "dump.sql"),
        output_dir,
        tables=tables,
        backslash_escapes=True,
    )
    assert dict(counts_df.collect()) == {
        "notes": 300,
        "statements_skipped": 0,
        "statements_quarantined": 0,
    }
    assert to_multiset(
        VersionedOutput(spark, output_dir).latest().read("notes")
    ) == to_multiset(enumerate(map("".join, token_lists)))


def test_custom_schemas_support_additional_types_and_arbitrary_column_names(
    spark, tmp_path, output_dir
):
    (tmp_path / "dump.sql").write_text(MYSQL_DUMP)
    tables = {
        "Tickets": "ID int, status string, row boolean, fault double, opened timestamp_ntz",
        "tags": "id string",
    }
    options = [
        "--tables",
        json.dumps(tables),
        "--backslash-escapes",
        "--output-dir",
        output_dir,
        "--show",
        "0",
    ]
    main(["load_script_tables", str(tmp_path / "dump.sql"), *options])
    version = VersionedOutput(spark, output_dir).latest()
    assert sorted(version.read("tickets").collect()) == [
        (1, "it's open", True, 1e-20, datetime(2024, 3, 4, 10, 0, 0, 500_000)),
        (2, "C:\\", False, -0.5, datetime(2024, 3, 5)),
        (3, None, False, None, datetime(2024, 3, 6, 1, 2, 3)),
    ]
    assert version.read("tags").collect() == [("x",)]
    quarantined_df = version.read("statements_quarantined").select(
        "statement_no", "status"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(5, "refused"), (6, "unreadable"), (7, "unreadable"), (9, "unreadable")]
    )
    assert version.row_count("statements_skipped") == 2


def test_numbers_load_only_without_overflow_or_precision_loss(
    spark, tmp_path, output_dir
):
    numbers = [
        "0",
        "-0.000",
        "0e-30",
        "10",
        "100e-2",
        "15e-1",
        "+.5",
        "5.",
        "1.50E1",
        "1e-18",
        "1e-19",
        "2147483648",
    ]
    numbers += [
        "1.0000000000001",
        "-12345678901234567890.123456789012345678",
        "1e20",
        "9" * 38,
        "1" + "0" * 38,
    ]
    type_limits = {
        "int": (0, 2**31),
        "decimal(38,18)": (18, 10**20),
        "decimal(38,0)": (0, 10**38),
    }
    tables = {
        f"t{index}": f"id int, amount {sql_type}"
        for index, sql_type in enumerate(type_limits)
    }
    inserts = (
        f"INSERT INTO {name} VALUES ({key}, {number});"
        for name in tables
        for key, number in enumerate(numbers)
    )
    (tmp_path / "numbers.sql").write_text("".join(inserts))
    load_script_tables(spark, str(tmp_path / "numbers.sql"), output_dir, tables=tables)
    for name, (scale, bound) in zip(tables, type_limits.values(), strict=True):
        assert dict(
            VersionedOutput(spark, output_dir).latest().read(name).collect()
        ) == {
            key: Decimal(number)
            for key, number in enumerate(numbers)
            if (Fraction(number) * 10**scale).denominator == 1
            and abs(Fraction(number)) < bound
        }


@pytest.mark.parametrize(
    "tables",
    [
        {},
        {"../t": "id int"},
        {"t": "id int, ID int"},
        {"t": "ids array<int>"},
        {"t": "id int", "T": "id int"},
        {"statements_skipped": "id int"},
    ],
)
def test_invalid_table_definitions_are_rejected_before_reading_input(
    spark, tmp_path, tables
):
    with pytest.raises(ValueError):
        load_script_tables(spark, str(tmp_path / "absent.sql"), tables=tables)


def test_dump_with_backslash_escapes_round_trips(spark, deliver, output_dir):
    jobs = [("A\\", "it\\'s \\n", None, None)]
    input_dir = deliver(
        jobs=jobs, locations=[], departments=[], employees=[], job_history=[]
    )
    script_df = hr_dump_and_restore(
        spark, input_dir, output_dir, backslash_escapes=True
    )
    assert (
        script_df.first()["statement"]
        == r"INSERT INTO jobs VALUES ('A\\', 'it\\''s \\n', NULL, NULL);"
    )
    assert VersionedOutput(spark, output_dir).latest().read("jobs").collect() == jobs
