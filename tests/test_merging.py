"""Tests for batch merging against hand-computed results."""

import pytest

from lotwise import read_snapshot
from lotwise.operators.contention import merge_in_request_order
from lotwise.operators.merging import BatchMerge, mark_merged
from tests.support.comparing import collect_sorted_tuples
from tests.support.extracts import MONDAY

BAG, STRAP, REPAIR = 1, 2, 3
(
    SUMS,
    DRAFTS,
    MERGED_BEFORE,
    MIXED_UNITS,
    SERVICE_ONLY,
    UNDATED,
    SPLITS,
    FITS,
    HAND_MADE,
) = range(1, 10)


@pytest.fixture(scope="module")
def folder(extract):
    orders = {
        1: (SUMS, {}, [(BAG, 2), (STRAP, 1), (REPAIR, 5)]),
        2: (SUMS, {}, [(BAG, 3), (None, 1), (STRAP, -1)]),
        3: (DRAFTS, {"merged": True}, [(BAG, 1)]),
        4: (DRAFTS, {"state": "draft"}, []),
        5: (MERGED_BEFORE, {"merged": True}, []),
        6: (MIXED_UNITS, {}, [(BAG, 2, 12), (BAG, 3)]),
        7: (SERVICE_ONLY, {}, [(REPAIR, 1)]),
        8: (UNDATED, {}, [(BAG, 1), (STRAP, 1)]),
        9: (SPLITS, {}, [(BAG, 14)]),
        10: (FITS, {}, [(BAG, 6)]),
    }
    split_request = {"edits": [{"line_no": 1, "split": True}]}
    requests = {
        UNDATED: {
            "planned_start": None,
            "edits": [{"line_no": 1, "planned_start": MONDAY}],
        },
        SPLITS: split_request,
        FITS: split_request,
        HAND_MADE: {"edits": [{"line_no": 5, "product_id": REPAIR, "qty": 4.0}]},
    }
    lines = [
        (order_id, *line)
        for order_id, (_, _, order_lines) in orders.items()
        for line in order_lines
    ]
    line_columns = ("line_id", "order_id", "product_id", "qty", "uom_units")
    return extract(
        company=[{"company_id": 1, "split_enabled": False}],
        product=[
            {"product_id": BAG},
            {"product_id": STRAP},
            {"product_id": REPAIR, "type": "service"},
        ],
        bom=[
            {
                "bom_id": 1,
                "product_id": BAG,
                "components": [{"component_id": STRAP, "qty": 2.0}],
            }
        ],
        bom_operation=[
            {"operation_id": 1, "bom_id": 1, "workcenter_id": 1, "time_cycle": 10.0}
        ],
        workcenter=[{"workcenter_id": 1}],
        sale_order=[
            {"order_id": key, "name": f"SO{key}"} | fields
            for key, (_, fields, _) in orders.items()
        ],
        sale_order_line=[
            dict(zip(line_columns, (key, *line))) for key, line in enumerate(lines)
        ],
        merge_batch=[{"batch_id": key} | requests.get(key, {}) for key in range(1, 10)],
        merge_selection=[
            {"batch_id": batch, "order_id": key}
            for key, (batch, _, _) in orders.items()
        ],
        production=[{"production_id": 10}],
        workorder=[{"workorder_id": 40, "production_id": 20, "plan_id": 70}],
    )


def test_options_convert_units_and_keep_unsplittable_lines(spark, folder):
    lots_df = BatchMerge(
        read_snapshot(spark, folder), convert_units=True, keep_unsplit=True
    ).lots()
    affected_df = lots_df.where(lots_df.batch_id.isin(MIXED_UNITS, FITS))
    assert collect_sorted_tuples(affected_df, "batch_id", "qty") == [
        (MIXED_UNITS, 27),
        (FITS, 6),
    ]


@pytest.mark.parametrize(("length", "rows_per_task"), [(2000, 100_000), (20, 7)])
def test_chain_of_overlapping_batches_accepts_alternate_batches(
    spark, extract, configure, length, rows_per_task
):
    configure({"spark.lotwise.rowsPerTask": rows_per_task})
    snapshot = read_snapshot(
        spark,
        extract(
            sale_order=[{"order_id": key} for key in range(length + 1)],
            merge_batch=[{"batch_id": key} for key in range(length)],
            merge_selection=[
                {"batch_id": key, "order_id": key + offset}
                for key in range(length)
                for offset in (0, 1)
            ],
        ),
    )
    assert collect_sorted_tuples(
        merge_in_request_order(snapshot.merge_batch, BatchMerge(snapshot).selected)
    ) == [
        (key, "ALREADY_MERGED", key - 1) if key % 2 else (key, "ACCEPTED", None)
        for key in range(length)
    ]
