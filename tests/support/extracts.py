"""Builders for small test extracts. All data is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.sources.schemas import EXTRACT_SCHEMAS

MONDAY = datetime(2024, 7, 1)

# Default values for columns that a test row omits. All other omitted columns are null.
_DEFAULTS = {
    "company": {"name": "Plant", "split_enabled": True, "split_hours": 1.0},
    "product": {
        "template_id": 1,
        "company_id": 1,
        "name": "Bag",
        "type": "product",
        "uom": "unit",
        "uom_units": 1.0,
    },
    "sale_order": {
        "name": "SO",
        "customer_id": 1,
        "state": "sale",
        "date_order": MONDAY,
    },
    "sale_order_line": {"created_at": MONDAY, "synced_at": MONDAY},
    "merge_batch": {"requested_at": MONDAY, "planned_start": MONDAY},
    "merge_selection": {"pos": 1},
    "bom": {"qty": 1.0},
    "bom_operation": {"name": "Sew"},
    "workcenter": {
        "company_id": 1,
        "name": "Table",
        "capacity": 1.0,
        "time_efficiency": 100.0,
    },
    "production": {
        "name": "MO",
        "product_id": 1,
        "company_id": 1,
        "qty": 1.0,
        "uom": "unit",
        "uom_units": 1.0,
        "state": "confirmed",
        "planned_start": MONDAY,
    },
    "workorder": {"seq": 1, "name": "Sew", "has_next": True, "state": "ready"},
    "booking": {"time_type": "other", "created_at": MONDAY},
}


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` after `MONDAY` at 00:00, the time of the extract."""
    return MONDAY + timedelta(hours=hours)


def make_interval(start_hour: float, end_hour: float) -> dict:
    """Build a shift or booking interval from hour offsets relative to `MONDAY`."""
    return {"date_from": at_hour(start_hour), "date_to": at_hour(end_hour)}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(StructType.fromDDL(EXTRACT_SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([_DEFAULTS[table] | row for row in rows], schema), path
    )


def write_extract(extract_dir: Path, **tables: list[dict]) -> str:
    """Write an extract and return its path. Omitted tables are written empty."""
    for table in EXTRACT_SCHEMAS:
        write_table(extract_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(extract_dir)


class MessyExtractGenerator:
    """Generate random tables that respect the declared keys and non-null columns but otherwise contain dirty data.

    Foreign keys may dangle or cross plants, arrays may contain nulls and duplicates, and numbers may be
    zero or negative. Timestamps fall on half-hour boundaries so that ties are common.
    """

    PLANTS, CENTERS, PRODUCTS, BOMS, OPERATIONS = 3, 15, 45, 55, 130
    SALES, BATCHES, ORDERS, STEPS, BOOKINGS = 260, 70, 130, 330, 170

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate the rows of all twelve tables, keyed by table name."""
        table_specs = {
            "company": (self._company, self.PLANTS),
            "workcenter": (self._workcenter, self.CENTERS),
            "product": (self._product, self.PRODUCTS),
            "bom": (self._bom, self.BOMS),
            "bom_operation": (self._operation, self.OPERATIONS),
            "sale_order": (self._sale_order, self.SALES),
            "sale_order_line": (self._sale_line, 3 * self.SALES),
            "merge_batch": (self._batch, self.BATCHES),
            "merge_selection": (self._pick, 2 * self.BATCHES),
            "production": (self._production, self.ORDERS),
            "workorder": (self._workorder, self.STEPS),
            "booking": (self._booking, self.BOOKINGS),
        }
        tables = {
            table: [make_row(key) for key in range(size)]
            for table, (make_row, size) in table_specs.items()
        }
        for product_id, component_id in ((12, 13), (13, 14), (14, 12), (16, 16)):
            cyclic_bom = {
                "product_id": product_id,
                "qty": 1.0,
                "components": [{"component_id": component_id, "qty": 1.0}],
            }
            tables["bom"][product_id] |= cyclic_bom
        for feed in ("sale_order_line", "merge_selection", "booking"):
            tables[feed] += self._random.choices(tables[feed], k=len(tables[feed]) // 8)
        for rows in tables.values():
            self._random.shuffle(rows)
        return tables

    def _any(self, *values):
        return self._random.choice(values)

    def _mostly(self, default, *edge_cases, rate=0.08):
        return self._any(*edge_cases) if self._random.random() < rate else default

    def _key(self, count: int, plant: int | None = None) -> int:
        """Return a foreign key into `count` records, usually within `plant`. Keys map to plants round-robin."""
        valid_key = self._random.randrange(
            *((count,) if plant is None else (plant % self.PLANTS, count, self.PLANTS))
        )
        return self._mostly(
            valid_key, self._random.randrange(count), count + 5, rate=0.06
        )

    def _keys(self, count: int, plant: int) -> list | None:
        return self._mostly(
            [
                self._mostly(self._key(count, plant), None)
                for _ in range(self._any(0, 1, 2, 3))
            ],
            None,
        )

    def _time(self, start_day: int, end_day: int) -> datetime:
        return at_hour(self._random.randrange(start_day * 48, end_day * 48) / 2)

    def _qty(self) -> float:
        return self._mostly(
            float(self._random.randint(1, 60)), 0.0, -3.0, 0.5, 12.25, rate=0.15
        )

    def _company(self, key):
        split_hours = (
            self._any(0.5, 0.75) if key < 2 else self._any(0.0, None, -1.0, 1.5)
        )
        return {
            "company_id": key,
            "split_enabled": key < 2 or self._any(None, False, True),
            "split_hours": split_hours,
        }

    def _workcenter(self, key):
        shifts = [
            make_interval(24 * day + 8, 24 * day + self._any(12, 16, 16, 26, 32))
            for day in range(-3, 12)
            if day % 7 < 5
        ]
        shifts += [
            self._any(*shifts),
            make_interval(14, 18),
            make_interval(60, 58),
            make_interval(5, 5),
            make_interval(1, 2) | {"date_to": None},
            None,
        ]
        self._random.shuffle(shifts)
        return {
            "workcenter_id": key,
            "company_id": self._mostly(key % self.PLANTS, None, 9, rate=0.05),
            "name": self._any(
                "Sewing Team", "Night Sewing", "Sewing 2", "sewing", "Cutting"
            ),
            "capacity": self._mostly(
                self._any(1.0, 2.0, 4.0, 6.0, 0.75), 0.0, None, -1.0, 0.3
            ),
            "time_start": self._mostly(self._any(0.0, 0.0, 5.0), None, -2.0),
            "time_stop": self._any(0.0, 1.0, None),
            "time_efficiency": self._mostly(
                self._any(100.0, 200.0, 125.0, 90.0), 0.0, None, rate=0.05
            ),
            "alt_ids": self._keys(self.CENTERS, key),
            "shifts": self._mostly(shifts, None, []),
        }

    def _product(self, key):
        return {
            "product_id": key,
            "template_id": key % 20,
            "company_id": self._mostly(key % self.PLANTS, None, 9),
            "type": self._mostly(
                self._any("product", "consu"), "service", None, "Product", rate=0.15
            ),
            "uom_units": self._mostly(1.0, 2.0, 12.0),
            "sewing_team_ids": self._keys(self.CENTERS, key),
        }

    def _bom(self, key):
        product_id = key % self.PRODUCTS
        components = [
            {
                "component_id": self._mostly(
                    product_id + self._random.randint(1, 4),
                    None,
                    product_id - 2,
                    rate=0.05,
                ),
                "qty": self._mostly(
                    self._any(0.5, 1.0, 3.0), None, 0.0, -1.0, rate=0.2
                ),
            }
            for _ in range(self._any(0, 0, 0, 1, 2, 5, 9))
        ]
        return {
            "bom_id": key,
            "product_id": self._mostly(product_id, None, 99),
            "seq": self._any(1, 1, 2, None),
            "qty": self._mostly(1.0, 0.0, 2.0, 10.0, -1.0, rate=0.15),
            "components": self._mostly(
                [self._mostly(component, None) for component in components], None
            ),
            "cutting_notes": self._any(None, "", " <b>Maß</b> & 縫\r\n\t"),
            "packing_notes": self._any(None, "fold " * 500),
        }

    def _operation(self, key):
        return {
            "operation_id": key,
            "bom_id": self._key(self.BOMS, key),
            "seq": self._any(10, 20, 30, None),
            "workcenter_id": self._key(self.CENTERS, key),
            "is_sewing": self._any(True, False, None),
            "time_cycle": self._mostly(
                self._random.randint(1, 40) / 4, 0.0, None, -1.0, 200.0
            ),
        }

    def _sale_order(self, key):
        return {
            "order_id": key,
            "name": self._mostly(f"SO{key}", "SO, ü"),
            "customer_id": key % 17,
            "state": self._mostly(
                "sale", "draft", "done", "done", None, "Sale ", rate=0.06
            ),
            "merged": self._mostly(self._any(False, None), True, rate=0.03),
            "date_order": self._time(-70, 0),
            "commitment_date": self._mostly(
                at_hour(24 * self._random.randint(-5, 20)), None, rate=0.2
            ),
        }

    def _sale_line(self, key):
        order_id = self._key(self.SALES)
        created_at = self._time(-70, 0)
        return {
            "line_id": key,
            "order_id": order_id,
            "product_id": self._mostly(
                (order_id // 2 + self._any(0, 1, 2)) % self.PRODUCTS,
                None,
                0,
                99,
                rate=0.2,
            ),
            "qty": self._qty(),
            "uom_units": self._mostly(1.0, None, 12.0, rate=0.3),
            "created_at": created_at,
            "synced_at": created_at + timedelta(hours=self._any(0, 1, 24, 25, 400)),
        }

    def _batch(self, key):
        def make_edit():
            fields = {
                "product_id": self._key(self.PRODUCTS),
                "qty": self._qty(),
                "planned_start": self._time(-2, 6),
                "reference": self._mostly("a", "A", ""),
                "removed": self._any(True, False),
            }
            sampled_fields = {
                name: value
                for name, value in fields.items()
                if self._random.random() < 0.3
            }
            line_no = self._mostly(self._any(1, 1, 2), None, 9)
            return sampled_fields | {
                "line_no": line_no,
                "split": self._any(True, False, None),
            }

        return {
            "batch_id": key,
            "requested_at": at_hour(-self._random.randint(1, 30)),
            "planned_start": self._mostly(
                at_hour(24 * self._random.randint(-1, 5)), None
            ),
            "edits": self._mostly(
                [self._mostly(make_edit(), None) for _ in range(self._any(0, 1, 2, 3))],
                None,
            ),
        }

    def _pick(self, key):
        batch_id = self._mostly(key // 2, 99, rate=0.03)
        order_id = self._mostly(key, key + 2, key + 3, 999)
        return {"batch_id": batch_id, "order_id": order_id, "pos": self._any(1, 2, 3)}

    def _production(self, key):
        start = at_hour(
            24 * self._random.randint(-35, -29)
            if key < 20
            else 12 * self._random.randint(-4, 22)
        )
        state = self._any("draft", "confirmed", "progress")
        return {
            "production_id": key,
            "name": f"MO/{key}",
            "product_id": self._key(self.PRODUCTS, key),
            "company_id": self._key(self.PLANTS, key),
            "bom_id": self._mostly(self._key(self.BOMS, key), None),
            "qty": self._qty(),
            "qty_produced": self._any(None, 0.0, 5.0, 100.0, -1.0),
            "uom_units": self._mostly(1.0, 2.0, 12.0, rate=0.15),
            "state": self._mostly(state, "done", "cancel", "to_close", None, rate=0.2),
            "split_done": self._mostly(self._any(False, None), True),
            "reference": self._any(None, "a", "c", "x"),
            "planned_start": start,
            "deadline": self._mostly(
                start + timedelta(hours=self._random.randint(-5, 120)), None
            ),
            "parent_id": self._mostly(
                self._any(None, key - 1, key - 1, key - 2), key, key + 1, 999
            ),
        }

    def _workorder(self, key):
        return {
            "workorder_id": key,
            "production_id": self._key(self.ORDERS, key),
            "seq": self._any(1, 2, 3),
            "name": self._any("Cut", "Sew", "sew"),
            "operation_id": self._mostly(self._key(self.OPERATIONS, key), None),
            "workcenter_id": self._mostly(
                self._key(self.CENTERS, key), None, rate=0.03
            ),
            "has_next": self._any(True, True, False, None),
            "state": self._any(
                "pending",
                "waiting",
                "ready",
                "ready",
                "progress",
                "done",
                "done",
                "cancel",
                None,
            ),
            "duration_expected": self._mostly(
                30.0 * self._random.randint(1, 12), None, 0.0, -5.0, 0.01, 1e13
            ),
            "duration_actual": self._mostly(
                float(self._random.randint(1, 400)), None, 0.0
            ),
            "finished_at": self._mostly(self._time(-21, 0), None, rate=0.3),
            "booking_id": self._any(None, self._key(self.BOOKINGS, key)),
            "plan_id": self._any(None, 0, 0, key % 11),
        }

    def _booking(self, key):
        start = self._time(-3, 10)
        return {
            "booking_id": key,
            "workcenter_id": self._mostly(
                self._key(self.CENTERS, key), None, 0, 0, 0, rate=0.15
            ),
            "date_from": start,
            "date_to": start
            + timedelta(hours=self._mostly(self._random.randint(1, 24) / 2, 0, -2, 90)),
            "time_type": self._any("other", "leave", None),
            "created_at": at_hour(-self._random.randint(1, 20)),
        }
