"""Jobs that validate an extract and generate production sheets from it."""

from pyspark.sql import SparkSession

from lotwise.operators.validation import SnapshotValidator
from lotwise.reports.sheets import production_sheets
from lotwise.sources.outputs import Folder, Tables, run_job
from lotwise.sources.snapshot import Snapshot


def run_validation(
    spark: SparkSession, input_dir: Folder, output_dir: Folder
) -> Snapshot:
    """Validate schemas, foreign keys and values, and quarantine invalid records.

    Writes all twelve tables without invalid or duplicate rows, and the invalid records as `quarantine`.
    Raises `SchemaError` if a column is missing or has the wrong type.
    """

    def validate(snapshot: Snapshot) -> Tables:
        validator = SnapshotValidator(snapshot)
        return validator.clean_tables() | {"quarantine": validator.quarantine()}

    return run_job(spark, validate, input_dir, output_dir)


def run_sheets(spark: SparkSession, input_dir: Folder, output_dir: Folder) -> Snapshot:
    """Write the shop-floor sheet for every manufacturing order to the `sheet` table."""

    def build_sheets(snapshot: Snapshot) -> Tables:
        return {"sheet": production_sheets(snapshot)}

    return run_job(spark, build_sheets, input_dir, output_dir)
