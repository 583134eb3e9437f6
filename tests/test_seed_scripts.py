"""Tests for loading SQL seed scripts. All scripts, including the malformed ones, are synthetic."""

import gzip
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.cli import main
from tablewright.jobs.loading.scripts import load_seed_script
from tablewright.sources import statements
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset

CLOSING_DELIMITERS = {
    "'": "'",
    '"': '"',
    "`": "`",
    "$$": "$$",
    "/*": "*/",
    "--": "\n",
    "#": "\n",
    "\\": "\n",
}
SAMPLE_DATE = date(1994, 3, 7)

MIXED_DIALECT_SCRIPT = r"""/* Staff; it's only
   a sample */
DROP SCHEMA IF EXISTS hr;;
CREATE FUNCTION touch() RETURNS void AS $$ INSERT INTO jobs VALUES ('NO'); INSERT INTO jobs VALUES ('NO'); $$;
\connect hr
insert into hr.Jobs (job_title, "JOB_ID", `max_salary`)values('Clerk''s -- /* Aide;','A', '90'), -- it's; one
  /* two */ ('C:\', 'B', 1.2e3) ;
# the boss's own; posts
INSERT/**/INTO "hr" . "job_history" VALUES
  (1, TO_DATE('07-MAR-1994', 'dd-MON-yyyy'), STR_TO_DATE('07-Mar-1994','%d-%M-%Y'), 'A', +5),
  (2, parsedatetime ( '07-mar-1994' , 'dd-MMM-yyyy' ), DATE '1994-03-07'),
  (3, '1994-03-07', TO_DATE(NULL, 'dd-MON-yyyy'), 'NULL', DEFAULT);
INSERT INTO job_history VALUES (4, '07-MAR-1994'), (4, TO_DATE('30-FEB-1994', 'dd-MON-yyyy'));
INSERT INTO job_history VALUES (5, TO_DATE('1994-03-07', 'dd-MON-yyyy'));
COMMIT;
INSERT INTO employees (version, commission_pct, employee_id) VALUES (NULL, .4, 1), (DEFAULT, NULL, 2);
INSERT INTO employees (employee_id) VALUES (9223372036854775807) -- no semicolon"""

INVALID_STATEMENTS = [
    "INSERT INTO regions VALUES (1);",
    "INSERT INTO jobs (job_id, colour) VALUES ('A', 'red');",
    "INSERT INTO jobs (job_id, job_id) VALUES ('A', 'A');",
    "INSERT INTO jobs (job_id, job_title) VALUES ('A', 'fine'), ('B');",
    "INSERT INTO jobs VALUES ('A', 'fine', 1), ('B', 'sum', 1 + 1);",
    "INSERT INTO jobs VALUES ('A', 'fine', 1), ('B', 'words', 'many');",
    "INSERT INTO jobs SELECT * FROM jobs;",
    "INSERT INTO jobs VALUES;",
    "INSERT INTO job_history VALUES (1, TO_DATE('03/07/94', 'mm/dd/yy'));",
    "SET name = 'unclosed;\nINSERT INTO departments VALUES (1);",
]


@pytest.fixture
def small_splits(setting, monkeypatch):
    setting("spark.sql.files.maxPartitionBytes", 1_500)
    monkeypatch.setattr(statements, "STRETCH_BYTES", 200)


def split_statements_sequentially(script: str) -> list[str]:
    parsed, start, pos = [], 0, 0
    while pos < len(script):
        opener = next(
            (opener for opener in CLOSING_DELIMITERS if script.startswith(opener, pos)),
            None,
        )
        ends_statement = script[pos] in ";\\"
        pos = (
            script.index(CLOSING_DELIMITERS[opener], pos + len(opener))
            + len(CLOSING_DELIMITERS[opener])
            if opener
            else pos + 1
        )
        if ends_statement:
            parsed, start = [*parsed, script[start:pos]], pos
    return [*parsed, script[start:]]


def generate_sql_script(seed: int) -> str:
    """Generate quoted strings and comments with embedded SQL delimiters, some longer than an input split."""
    rng, parts = random.Random(seed), []
    for _ in range(250):
        opener, closer = rng.choice(list(CLOSING_DELIMITERS.items()))
        tokens = [
            token
            for token in (*CLOSING_DELIMITERS, "*/", "\n", ";", "(", "((", "é", "), (")
            if token != closer
        ]
        body = " ".join(rng.choices(tokens, k=rng.choice([0, 1, 5, 20] * 15 + [1_200])))
        parts += [
            opener,
            " ",
            body,
            " ",
            closer,
            rng.choice(["", ";", " a - b / c;", "(", "$ "]),
        ]
    return "".join(parts)


def test_parallel_statement_splitting_matches_sequential_parser(
    spark, tmp_path, small_splits
):
    scripts = {
        "a.sql": generate_sql_script(1),
        "b.sql": "(" + generate_sql_script(2),
        "c.sql.gz": generate_sql_script(3),
    }
    for name, script in scripts.items():
        (tmp_path / name).write_bytes(
            gzip.compress(script.encode()) if name.endswith("gz") else script.encode()
        )
    assert (
        spark.read.text(str(tmp_path)).select(F.spark_partition_id()).distinct().count()
        > 20
    )
    statements_df = statements.read_statements(spark, [str(tmp_path)])
    assert to_multiset(
        statements_df.select(
            F.substring_index("script", "/", -1), "statement_no", "text"
        )
    ) == to_multiset(
        (name, *statement)
        for name, script in scripts.items()
        for statement in enumerate(split_statements_sequentially(script), start=1)
    )


def test_parses_column_lists_comments_and_dates_in_three_dialects(
    spark, tmp_path, output_dir
):
    (tmp_path / "seed.sql").write_bytes(
        b"\xef\xbb\xbf" + MIXED_DIALECT_SCRIPT.replace("\n", "\r\n").encode()
    )
    result_df = load_seed_script(spark, str(tmp_path / "seed.sql"), output_dir)
    version = VersionedOutput(spark, output_dir).latest()
    assert to_multiset(version.read("jobs")) == to_multiset(
        [("A", "Clerk's -- /* Aide;", None, 90), ("B", "C:\\", None, 1200)]
    )
    assert to_multiset(version.read("job_history")) == to_multiset(
        [
            (1, SAMPLE_DATE, SAMPLE_DATE, "A", 5),
            (2, SAMPLE_DATE, SAMPLE_DATE, None, None),
            (3, SAMPLE_DATE, None, "NULL", None),
        ]
    )
    assert to_multiset(
        version.read("employees").select("employee_id", "commission_pct", "version")
    ) == to_multiset([(1, Decimal("0.4"), None), (2, None, 0), (2**63 - 1, None, 0)])
    rejected_df = result_df.where("status != 'loaded'").select(
        "employee_id", "start_date", "statement_rows", "status"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [
            (4, SAMPLE_DATE, 2, "refused"),
            (4, None, 2, "refused"),
            (5, None, 1, "refused"),
        ]
    )
    skipped_df = version.read("statements_skipped").select(
        "statement_no", F.substring("statement", 1, 6)
    )
    assert to_multiset(skipped_df) == to_multiset(
        [(1, "DROP S"), (3, "CREATE"), (4, "\\conne"), (9, "COMMIT")]
    )
    assert version.report == {"statements_skipped": 4, "statements_quarantined": 2}


def test_invalid_statements_are_fully_quarantined_without_affecting_other_files(
    spark, tmp_path, output_dir
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.sql").write_text("\n".join(INVALID_STATEMENTS))
    (tmp_path / "in/2.sql").write_text("INSERT INTO jobs VALUES ('Z')")
    main(
        [
            "load_seed_script",
            str(tmp_path / "in"),
            "--output-dir",
            output_dir,
            "--show",
            "0",
        ]
    )
    version = VersionedOutput(spark, output_dir).latest()
    assert version.read("jobs").collect() == [("Z", None, None, None)]
    quarantined_df = version.read("statements_quarantined").select(
        "statement_no", "statement", "status"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        (*statement, "unreadable")
        for statement in enumerate(INVALID_STATEMENTS, start=1)
    )


def test_single_line_inserts_split_across_tasks_and_files_load_atomically(
    spark, tmp_path, small_splits
):
    def build_insert(employee_id: int, last_end_date: str) -> str:
        end_dates = ["07-MAR-1994"] * 199 + [last_end_date]
        rows = (
            f"('),({index}', TO_DATE('{end_date}', 'dd-MON-yyyy'), {employee_id})"
            for index, end_date in enumerate(end_dates)
        )
        return f"INSERT INTO job_history (job_id, end_date, employee_id) VALUES {'/* ), ( */,'.join(rows)};"

    script = build_insert(1, "07-MAR-1994") + build_insert(2, "7-MAR-1994")
    for index, start in enumerate(range(0, len(script), 7_001)):
        (tmp_path / f"part-{index:05}.txt").write_text(script[start : start + 7_001])
    assert (
        statements.read_statements(spark, [str(tmp_path)])
        .agg(F.max(F.length("text")))
        .first()[0]
        < 1_000
    )
    result_df = load_seed_script(spark, str(tmp_path)).select(
        "employee_id", "job_id", "statement_rows", "status"
    )
    statuses = {1: "loaded", 2: "refused"}
    assert to_multiset(result_df) == to_multiset(
        (key, f"),({index}", 200, statuses[key])
        for key in statuses
        for index in range(200)
    )


@pytest.mark.parametrize("script", ["", "-- nothing; yet"])
def test_empty_script_produces_empty_tables(spark, tmp_path, output_dir, script):
    (tmp_path / "seed.sql").write_text(script)
    assert (
        load_seed_script(spark, str(tmp_path / "seed.sql"), output_dir).collect() == []
    )
    version = VersionedOutput(spark, output_dir).latest()
    assert [version.row_count(name) for name in version.table_names] == [0] * 7
