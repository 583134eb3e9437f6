"""Incremental refresh of the staff database audit from the employee change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import ROW_OPS, read_changes, read_editable_employees
from tablewright.jobs.changes.merging import apply_change_log, compute_change_images
from tablewright.jobs.loading.staff import read_staff_tables
from tablewright.model.staff import EMPLOYEES, STAFF_TABLES
from tablewright.model.table import TableSpec
from tablewright.operators import findings
from tablewright.operators.incremental import ChangeBatch
from tablewright.operators.joins import union_all
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import store
from tablewright.sources import files
from tablewright.sources.buckets import BucketSpec
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import find_table_folder, literal_table, table_path

AUDITED_TABLES = tuple(spec for spec in STAFF_TABLES if spec.rules)
METRIC_COLUMNS = ("violations_before", "added", "resolved")


@job
def hr_audit_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    recheck: bool = False,
) -> DataFrame:
    """Apply the change log and incrementally update the staff database's constraint violations.

    Returns the before, after, added and resolved violation counts per table and rule. These include indirectly
    affected rows in any table, such as a department whose manager is deleted. The latest change per id takes effect.

    Publishes ``employees`` and, for each table, ``<table>_findings`` and ``<table>_finding_changes`` (see
    ``operators.findings``). Pass that version as the first input directory when processing the next log to reuse its
    findings. A full audit runs only if no findings are stored alongside the employees, or if ``recheck`` is set. Set
    it after modifying any of the other staff tables.
    """
    tables = read_staff_tables(spark, input_dir)
    change_log = read_changes(spark, input_dir, *ROW_OPS)
    tables[EMPLOYEES.name] = read_editable_employees(spark, input_dir)
    batch = ChangeBatch(
        tables,
        {
            EMPLOYEES.name: store(
                compute_change_images(tables[EMPLOYEES.name], change_log)
            )
        },
    )
    findings_dir = find_table_folder(spark, input_dir, EMPLOYEES.name)

    def get_baseline(spec: TableSpec) -> DataFrame:
        path = table_path(findings_dir, f"{spec.name}_findings")
        if recheck or not files.exists(spark, path):
            return store(findings.find_all(tables, spec))
        return spark.read.parquet(path)

    def get_deltas(spec: TableSpec) -> DataFrame:
        return store(findings.compute_finding_deltas(batch, spec))

    results = run_concurrently(
        spark,
        [
            partial(fn, spec)
            for spec in AUDITED_TABLES
            for fn in (get_baseline, get_deltas)
        ],
    )
    employees = read_editable_employees(spark, input_dir, by_bucket=True)
    bucket_spec = BucketSpec.for_merging(employees, change_log, EMPLOYEES.key)
    outputs = {
        EMPLOYEES.name: apply_change_log(
            employees, change_log, buckets=bucket_spec.count
        )
    }
    reports = []
    for spec, baseline, deltas in zip(AUDITED_TABLES, results[::2], results[1::2]):
        outputs |= {
            f"{spec.name}_findings": findings.apply_finding_deltas(baseline, deltas),
            f"{spec.name}_finding_changes": deltas,
        }
        reports.append(_build_report(spec, baseline, deltas))
    VersionedOutput(spark, output_dir).publish(outputs, {EMPLOYEES.name: bucket_spec})
    return union_all(reports)


def _build_report(spec: TableSpec, baseline: DataFrame, deltas: DataFrame) -> DataFrame:
    all_rules = literal_table(
        baseline.sparkSession, {"rule_name": "string"}, [(name,) for name in spec.rules]
    )
    metric_dfs = [
        all_rules.selectExpr("rule_name", "0L", "0L", "0L"),
        baseline.selectExpr("rule_name", "`rows`", "0L", "0L"),
        deltas.selectExpr(
            "rule_name", "0L", "greatest(`rows`, 0)", "greatest(-`rows`, 0)"
        ),
    ]
    metrics = union_all(df.toDF("rule_name", *METRIC_COLUMNS) for df in metric_dfs)
    by_rule = metrics.groupBy(F.lit(spec.name).alias("table_name"), "rule_name")
    totals = by_rule.agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
    return totals.withColumn(
        "violations_after", F.expr("violations_before + added - resolved")
    )
