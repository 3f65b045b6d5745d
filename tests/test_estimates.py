"""Tests that approximations stay within error bounds and that models and searches beat their baselines.

Models are evaluated on held-out data.
"""

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lotwise import read_snapshot
from lotwise.functions.time import timestamp_lit
from lotwise.models import demand_forecast, late_risk, sewing_teams, step_times
from lotwise.plans import learning
from lotwise.queries import demand, planning, shop_floor
from lotwise.queries.predictions import (
    FIRST_FORECAST_WEEK,
    FOUR_WEEKS_BEFORE_EXTRACT,
    TWO_WEEKS_BEFORE_EXTRACT,
)
from tests.support import brute_force
from tests.support.comparing import (
    Database,
    assert_same_rows,
    rows_of,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_snapshot(spark, sample_dir)


@pytest.fixture(scope="module")
def database(sample_dir):
    return Database(sample_dir)


def test_approx_product_reach_is_close_to_exact_counts(spark, data_root):
    extract_dir = str(data_root / "sf0.1")
    exact = {
        (row["product_id"], row["period"]): row
        for row in Database(extract_dir).stated("exact_product_reach")
    }
    estimates = rows_of(demand.approx_product_reach(spark, extract_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["product_id"], row["period"]]
        assert row["lines"] == expected["lines"]
        assert all(
            abs(row[name] - expected[name]) <= max(0.05 * expected[name], 1)
            for name in ("orders", "customers")
        )


def test_approx_overrun_quantiles_are_within_rank_error(spark, sample_dir, database):
    exact = {
        (row["company_id"], row["step_name"]): row["ratios"]
        for row in database.stated("overrun_ratios")
    }
    estimates = rows_of(shop_floor.approx_overrun_quantiles(spark, sample_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        ratios = exact[row["company_id"], row["step_name"]]
        assert row["steps"] == len(ratios)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(ratios, row[name]) + 1, bisect_right(ratios, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(ratios)) <= 0.01 * len(ratios) + 1
                for rank in ranks
            )


def test_step_time_model_beats_stored_durations_without_leakage(
    spark, sample_dir, sample, database, tmp_path
):
    training_outputs = learning.run_step_learning(
        spark, sample_dir, tmp_path / "model", cutoff=TWO_WEEKS_BEFORE_EXTRACT
    )
    predictions = dict(collect_sorted_tuples(training_outputs["step_prediction"]))
    scope_filter = f"state IS DISTINCT FROM 'cancel' AND (finished_at < '{TWO_WEEKS_BEFORE_EXTRACT}') IS NOT TRUE"
    assert predictions.keys() == {
        row["workorder_id"]
        for row in database.rows(f"FROM workorder WHERE {scope_filter}")
    }
    assert min(predictions.values()) >= 0
    labeled_filter = "state = 'done' AND duration_actual > 0 AND duration_expected > 0"
    held_out = database.rows(
        f"FROM workorder WHERE {scope_filter} AND {labeled_filter}"
    )
    model_mae = mean(
        abs(predictions[row["workorder_id"]] - row["duration_actual"])
        for row in held_out
    )
    baseline_mae = mean(
        abs(row["duration_expected"] - row["duration_actual"]) for row in held_out
    )
    assert model_mae <= 0.6 * baseline_mae
    assert collect_sorted_tuples(training_outputs["step_error"]) == [
        pytest.approx((len(held_out), model_mae, baseline_mae))
    ]

    masked_duration = F.when(
        F.col("finished_at") < timestamp_lit(TWO_WEEKS_BEFORE_EXTRACT),
        F.col("duration_actual"),
    )
    masked_snapshot = sample.replace(
        workorder=sample.workorder.withColumn("duration_actual", masked_duration)
    )
    masked_predictions_df = step_times.predict_step_minutes(
        masked_snapshot, TWO_WEEKS_BEFORE_EXTRACT
    )["step_prediction"]
    assert dict(collect_sorted_tuples(masked_predictions_df)) == pytest.approx(
        predictions
    )

    scoring_outputs = learning.run_step_scoring(
        spark, sample_dir, tmp_path / "scores", model_dir=str(tmp_path / "model")
    )
    rescored = dict(collect_sorted_tuples(scoring_outputs["step_prediction"]))
    assert rescored and rescored.items() <= predictions.items()


def test_late_orders_score_above_on_time_orders_without_leakage(
    spark, sample_dir, sample, database, tmp_path
):
    training_outputs = learning.run_late_learning(
        spark, sample_dir, tmp_path / "model", cutoff=FOUR_WEEKS_BEFORE_EXTRACT
    )
    risk_scores = dict(collect_sorted_tuples(training_outputs["late_risk"]))
    scope_filter = f"deadline IS NOT NULL AND planned_start >= '{FOUR_WEEKS_BEFORE_EXTRACT}' AND p.state IS DISTINCT FROM 'cancel'"
    assert risk_scores.keys() == {
        row["production_id"]
        for row in database.rows(f"FROM production p WHERE {scope_filter}")
    }
    assert all(0 <= score <= 1 for score in risk_scores.values())
    outcomes = database.rows(
        f"""SELECT production_id, max(finished_at) > deadline AS late
            FROM production p JOIN workorder USING (production_id)
            WHERE {scope_filter} AND p.state = 'done' GROUP BY production_id, deadline"""
    )
    late_scores, on_time_scores = [
        [risk_scores[row["production_id"]] for row in outcomes if row["late"] is label]
        for label in (True, False)
    ]
    auc = mean(
        (positive > negative) + (positive == negative) / 2
        for positive in late_scores
        for negative in on_time_scores
    )
    assert auc >= 0.75
    assert collect_sorted_tuples(training_outputs["late_quality"]) == [
        pytest.approx((len(late_scores) + len(on_time_scores), auc))
    ]

    is_held_out = F.col("production_id").isin(list(risk_scores))
    masked_columns = {
        name: F.when(~is_held_out, F.col(name))
        for name in ("state", "duration_actual", "finished_at")
    }
    masked_snapshot = sample.replace(
        workorder=sample.workorder.withColumns(masked_columns),
        production=sample.production.withColumn("state", masked_columns["state"]),
    )
    masked_risk_df = late_risk.predict_late_productions(
        masked_snapshot, FOUR_WEEKS_BEFORE_EXTRACT
    )["late_risk"]
    assert dict(collect_sorted_tuples(masked_risk_df)) == pytest.approx(risk_scores)

    scoring_outputs = learning.run_late_scoring(
        spark, sample_dir, tmp_path / "scores", model_dir=str(tmp_path / "model")
    )
    rescored = dict(
        collect_sorted_tuples(scoring_outputs["late_risk"].where(is_held_out))
    )
    assert rescored and rescored == pytest.approx(
        {key: risk_scores[key] for key in rescored}
    )


def test_forecast_beats_both_baselines_without_leakage(spark, data_root):
    extract_dir = str(data_root / "sf0.1")
    snapshot = read_snapshot(spark, extract_dir)
    result = demand_forecast.forecast_weekly_demand(snapshot, FIRST_FORECAST_WEEK)
    forecast = rows_of(result["demand_forecast"])
    weekly_sales = Database(extract_dir).rows(
        """SELECT product_id, date_trunc('week', created_at)::DATE::VARCHAR AS week, sum(qty) AS qty
           FROM (SELECT DISTINCT * FROM sale_order_line)
           JOIN sale_order USING (order_id) JOIN product USING (product_id)
           WHERE qty > 0 AND state IN ('sale', 'done') AND type IN ('product', 'consu') GROUP BY ALL"""
    )
    actuals = {(row["product_id"], row["week"]): row["qty"] for row in weekly_sales}
    assert len(forecast) == 4 * len(
        {product_id for product_id, week in actuals if week < str(FIRST_FORECAST_WEEK)}
    )

    def sum_squared_errors(predict) -> float:
        return sum(
            (predict(row) - actuals.get((row["product_id"], str(row["week"])), 0)) ** 2
            for row in forecast
        )

    model_sse = sum_squared_errors(lambda row: row["forecast_qty"])
    zero_sse = sum_squared_errors(lambda row: 0)
    last_week_sse = sum_squared_errors(
        lambda row: actuals.get((row["product_id"], "2024-05-27"), 0)
    )
    assert model_sse < min(zero_sse, last_week_sse)
    assert collect_sorted_tuples(result["forecast_error"]) == [
        pytest.approx((model_sse, zero_sse, last_week_sse))
    ]

    history_df = snapshot.sale_order_line.where(
        F.col("created_at") < timestamp_lit(FOUR_WEEKS_BEFORE_EXTRACT)
    )
    history_only_result = demand_forecast.forecast_weekly_demand(
        snapshot.replace(sale_order_line=history_df), FIRST_FORECAST_WEEK
    )
    assert_same_rows(rows_of(history_only_result["demand_forecast"]), forecast)


def test_suggests_teams_from_products_with_same_fabric(spark, extract):
    """Each fabric maps to one team, and the first three products have no team assigned."""
    product_ids = range(30)
    shared_component = {"component_id": 99}
    extract_dir = extract(
        workcenter=[
            {"workcenter_id": team_id, "name": "Sewing"} for team_id in range(3)
        ],
        product=[
            {
                "product_id": key,
                "template_id": key,
                "sewing_team_ids": [key % 3] if key > 2 else [],
            }
            for key in product_ids
        ],
        bom=[
            {
                "bom_id": key,
                "product_id": key,
                "components": [shared_component, {"component_id": key % 3}],
            }
            for key in product_ids
        ],
        bom_operation=[
            {"operation_id": key, "bom_id": key, "workcenter_id": 0, "is_sewing": True}
            for key in product_ids
        ],
    )
    suggestions_df = sewing_teams.suggest_sewing_teams(
        read_snapshot(spark, extract_dir), top=1
    )
    assert collect_sorted_tuples(suggestions_df, "product_id", "workcenter_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_suggests_teams_for_plant_with_many_evenly_used_teams(spark, extract):
    product_ids = range(53)
    extract_dir = extract(
        workcenter=[
            {"workcenter_id": team_id, "name": "Sewing"} for team_id in range(50)
        ],
        product=[
            {
                "product_id": key,
                "template_id": key,
                "sewing_team_ids": [key] * (key < 50),
            }
            for key in product_ids
        ],
        bom=[{"bom_id": key, "product_id": key} for key in product_ids],
        bom_operation=[
            {"operation_id": key, "bom_id": key, "workcenter_id": 0, "is_sewing": True}
            for key in product_ids
        ],
    )
    suggestions_df = sewing_teams.suggest_sewing_teams(
        read_snapshot(spark, extract_dir)
    )
    assert collect_sorted_tuples(suggestions_df, "product_id", "rank") == [
        (key, rank) for key in (50, 51, 52) for rank in (1, 2, 3)
    ]


def test_suggested_teams_are_faster_than_plant_average_on_held_out_data(
    spark, data_root
):
    snapshot = read_snapshot(spark, data_root / "sf0.1")
    training_snapshot = snapshot.replace(
        workorder=snapshot.workorder.where(
            F.col("finished_at") < timestamp_lit(TWO_WEEKS_BEFORE_EXTRACT)
        )
    )
    held_out = Database(data_root / "sf0.1").rows(
        f"""SELECT workcenter_id, median(duration_actual / duration_expected) AS pace,
                   pace / avg(pace) OVER (PARTITION BY company_id) AS relative
            FROM workorder JOIN workcenter c USING (workcenter_id)
            WHERE c.name LIKE '%Sewing%' AND finished_at >= '{TWO_WEEKS_BEFORE_EXTRACT}'
                AND duration_actual > 0 AND duration_expected > 0
            GROUP BY workcenter_id, company_id"""
    )
    relative_pace = {row["workcenter_id"]: row["relative"] for row in held_out}
    suggestions = collect_sorted_tuples(
        sewing_teams.suggest_sewing_teams(training_snapshot, top=1), "workcenter_id"
    )
    assert (
        mean(
            relative_pace[team_id]
            for (team_id,) in suggestions
            if team_id in relative_pace
        )
        < 0.95
    )


def test_improved_plan_order_misses_fewer_deadlines_without_regressing_any_plant(
    spark, sample_dir, database
):
    proposal = {
        row["production_id"]: row
        for row in rows_of(planning.improve_plan_order(spark, sample_dir))
    }
    for plant_rows in brute_force.group_rows_by(
        list(proposal.values()), "company_id"
    ).values():
        assert sorted(row["turn"] for row in plant_rows) == list(
            range(1, len(plant_rows) + 1)
        )
        assert sum(row["missed"] for row in plant_rows) <= sum(
            row["baseline_missed"] for row in plant_rows
        )
    assert sum(row["missed"] for row in proposal.values()) < sum(
        row["baseline_missed"] for row in proposal.values()
    )

    def get_proposed_position(order: dict) -> int:
        return proposal.get(order["production_id"], {}).get("turn", 0)

    routes = brute_force.get_scheduled_routes(database)
    for column, sort_key in (
        ("baseline_finish", None),
        ("finish", get_proposed_position),
    ):
        plan = brute_force.allocate_capacity(database, turn=sort_key)
        slots = {row["workorder_id"]: row for row in plan}
        unschedulable_ids = {row["production_id"] for row in plan if row["is_stuck"]}
        for production_id, row in proposal.items():
            last_step = routes[production_id][-1]
            assert row[column] == (
                None
                if production_id in unschedulable_ids
                else slots.get(last_step["workorder_id"], last_step)["date_to"]
            )
