"""Validate an extract against the foreign key constraints and value rules that planning relies on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import codes
from lotwise.primitives.tables import append, anti_join, lookup
from lotwise.sources.schemas import EXTRACT_SCHEMAS, FEEDS, FOREIGN_KEYS, column_names
from lotwise.sources.scratch import materialize
from lotwise.sources.snapshot import Snapshot

# Table name -> error code -> SQL predicate that matches invalid rows.
_VALUE_RULES = {
    "production": {"BAD_REFERENCE": f"reference NOT IN {codes.REFERENCES}"},
    "bom": {"BAD_YIELD": "(qty > 0) IS NOT TRUE"},
    "workcenter": {"BAD_RATE": "(capacity > 0 AND time_efficiency > 0) IS NOT TRUE"},
    "booking": {"BAD_INTERVAL": "date_to < date_from"},
}


class SnapshotValidator:
    """Classify every record as valid or quarantined.

    Foreign keys are checked against the raw tables, so failures do not cascade. Only distinct key values
    are shuffled to find dangling references; the full rows are then joined to that much smaller set.
    """

    def __init__(self, snapshot: Snapshot):
        dangling_keys = []
        for key, parent_table, child_tables in FOREIGN_KEYS:
            referenced_keys = (
                append(*[snapshot[table].select(key) for table in child_tables])
                .where(F.isnotnull(key))
                .distinct()
            )
            dangling_keys.append(
                anti_join(referenced_keys, snapshot[parent_table], key)
            )
        self._dangling = materialize(append(*dangling_keys))
        self._checked = {
            table: self._with_problems(table, snapshot[table])
            for table in EXTRACT_SCHEMAS
        }

    def clean_tables(self) -> dict[str, DataFrame]:
        """Return all tables with invalid records removed, deduplicating those in `FEEDS`."""
        valid_tables = {
            table: df.where("size(_problems) = 0").drop("_problems")
            for table, df in self._checked.items()
        }
        return {
            table: df.distinct() if table in FEEDS else df
            for table, df in valid_tables.items()
        }

    def quarantine(self) -> DataFrame:
        """Return one row per invalid record and error code (`problem`), with the full `record` as JSON."""
        invalid_dfs = [
            df.where("size(_problems) > 0").selectExpr(
                f"'{table}' AS table_name",
                f"{column_names(EXTRACT_SCHEMAS[table])[0]} AS record_id",
                "explode(_problems) AS problem",
                "to_json(struct(* EXCEPT (_problems))) AS record",
            )
            for table, df in self._checked.items()
        ]
        return append(*invalid_dfs).distinct()

    def _with_problems(self, table: str, df: DataFrame) -> DataFrame:
        columns = [f"`{name}`" for name in df.columns]
        checks: list[Column] = [
            F.when(F.expr(rule), error_code)
            for error_code, rule in _VALUE_RULES.get(table, {}).items()
        ]
        for key in (
            foreign_key.key
            for foreign_key in FOREIGN_KEYS
            if table in foreign_key.users
        ):
            dangling_keys = self._dangling.where(F.isnotnull(key)).selectExpr(
                key, f"true AS _unknown_{key}"
            )
            df = lookup(
                df,
                dangling_keys,
                key,
                "left",
                spread_nulls_by=column_names(EXTRACT_SCHEMAS[table])[0],
            )
            checks.append(
                F.when(
                    F.col(f"_unknown_{key}"),
                    f"UNKNOWN_{key.removesuffix('_id').upper()}",
                )
            )
        return df.select(
            *columns,
            F.array_compact(F.array(*checks).cast("array<string>")).alias("_problems"),
        )
