"""Table schemas, foreign keys and schema validation."""

from functools import cache
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructType

# Tables exported by the source system. The first column identifies a record.
EXTRACT_SCHEMAS = {
    "company": "company_id bigint, name string, split_enabled boolean, split_hours double",
    "product": """
        product_id bigint, template_id bigint, company_id bigint, name string, type string,
        uom string, uom_units double, sewing_team_ids array<bigint>""",
    "sale_order": """
        order_id bigint, name string, customer_id bigint, state string, merged boolean,
        date_order timestamp_ntz, commitment_date timestamp_ntz""",
    "sale_order_line": """
        line_id bigint, order_id bigint, product_id bigint, qty double, uom string, uom_units double,
        note string, created_at timestamp_ntz, synced_at timestamp_ntz""",
    "merge_batch": """
        batch_id bigint, requested_at timestamp_ntz, planned_start timestamp_ntz,
        edits array<struct<
            line_no: int, product_id: bigint, qty: double, planned_start: timestamp_ntz,
            split: boolean, reference: string, removed: boolean>>""",
    "merge_selection": "batch_id bigint, order_id bigint, pos int",
    "bom": """
        bom_id bigint, product_id bigint, seq int, qty double,
        components array<struct<component_id: bigint, qty: double>>,
        cutting_notes string, sewing_notes string, packing_notes string""",
    "bom_operation": """
        operation_id bigint, bom_id bigint, seq int, name string, workcenter_id bigint,
        is_sewing boolean, time_cycle double""",
    "workcenter": """
        workcenter_id bigint, company_id bigint, name string, capacity double, time_start double,
        time_stop double, time_efficiency double, alt_ids array<bigint>,
        shifts array<struct<date_from: timestamp_ntz, date_to: timestamp_ntz>>""",
    "production": """
        production_id bigint, name string, product_id bigint, company_id bigint, bom_id bigint,
        qty double, qty_produced double, uom string, uom_units double, state string,
        split_done boolean, reference string, planned_start timestamp_ntz, deadline timestamp_ntz,
        parent_id bigint""",
    "workorder": """
        workorder_id bigint, production_id bigint, seq int, name string, operation_id bigint,
        workcenter_id bigint, has_next boolean, state string, duration_expected double,
        duration_actual double, finished_at timestamp_ntz, booking_id bigint, plan_id bigint""",
    "booking": """
        booking_id bigint, workcenter_id bigint, date_from timestamp_ntz, date_to timestamp_ntz,
        name string, time_type string, created_at timestamp_ntz""",
}

# Tables maintained by the merge and split jobs. They are read as empty until a job has written them.
LEDGER_SCHEMAS = {
    "plan": "plan_id bigint, batch_id bigint, production_id bigint",
    "lineage": "production_id bigint, parent_id bigint, message string",
    "component_need": "production_id bigint, component_id bigint, qty double",
    "expected_output": "production_id bigint, product_id bigint, uom string, expected_qty double",
}

SCHEMAS = EXTRACT_SCHEMAS | LEDGER_SCHEMAS

# Tables that may contain duplicate rows.
FEEDS = ("sale_order_line", "merge_selection", "booking")


class ForeignKey(NamedTuple):
    """A key column, its parent table, and the extract tables that reference it under the same column name."""

    key: str
    owner: str
    users: tuple[str, ...]


FOREIGN_KEYS = (
    ForeignKey("order_id", "sale_order", ("sale_order_line", "merge_selection")),
    ForeignKey("batch_id", "merge_batch", ("merge_selection",)),
    ForeignKey("product_id", "product", ("sale_order_line", "bom", "production")),
    ForeignKey("company_id", "company", ("product", "workcenter", "production")),
    ForeignKey("bom_id", "bom", ("bom_operation", "production")),
    ForeignKey(
        "workcenter_id", "workcenter", ("bom_operation", "workorder", "booking")
    ),
    ForeignKey("production_id", "production", ("workorder",)),
    ForeignKey("operation_id", "bom_operation", ("workorder",)),
    ForeignKey("booking_id", "booking", ("workorder",)),
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema string."""
    return tuple(StructType.fromDDL(schema).names)


def check_schema(table: str, actual: StructType) -> None:
    """Raise a `SchemaError` listing all missing or mistyped columns, if any. Extra columns are allowed."""
    mismatches = _find_schema_mismatches(
        table, StructType.fromDDL(SCHEMAS[table]), actual
    )
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"column {path} is missing"]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(path, expected.elementType, actual.elementType)
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                f"{path}.{field.name}", field.dataType, actual_types.get(field.name)
            )
        ]
    if expected != actual:
        return [
            f"column {path} is {actual.simpleString()} but must be {expected.simpleString()}"
        ]
    return []
