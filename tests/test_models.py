"""Test model accuracy on held-out data and check for target leakage."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from martloom.functions.times import timestamp_literal
from martloom.models import closures, delays, demand, fares, identities, segments
from martloom.plans.airline import FORECAST_START
from martloom.sources.tables import TABLE_NAMES, read_table
from tests.building import make_tickets, flight, make_source
from tests.comparing import collect_sorted, run_sql


def area_under_curve(predictions, label_col):
    rows = predictions.dropna(subset=label_col).toPandas()
    positive = rows[label_col].astype(bool)
    ranks = rows["probability"].rank()
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def read_all_tables(spark, data_dir):
    return {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}


def collect_predictions(df):
    return [value for *_, value in collect_sorted(df)]


def get_forecast_period_flights(tables):
    return tables["flights"].where(
        F.col("scheduled_departure") >= timestamp_literal(FORECAST_START)
    )


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_tables", 0.6), ("larger_tables", 0.68)]
)
def test_delay_model_meets_minimum_auc(spark, request, tables, least):
    scored = delays.predict_delays(spark, request.getfixturevalue(tables))
    assert area_under_curve(scored, "late") >= least


def test_saved_delay_model_ignores_outcomes_and_handles_unseen_codes(
    spark, tiny_tables, tmp_path
):
    scored = delays.predict_delays(spark, tiny_tables, str(tmp_path))
    (version_dir,) = tmp_path.iterdir()
    model = LogisticRegressionModel.load(str(version_dir))
    masked_outcomes = {
        "actual_departure": F.lit(None).cast("timestamp"),
        "status": F.lit("Scheduled"),
    }
    rescored = delays.score(
        model,
        get_forecast_period_flights(read_all_tables(spark, tiny_tables)).withColumns(
            masked_outcomes
        ),
    )
    assert collect_predictions(rescored) == collect_predictions(scored)
    (unseen_score,) = collect_predictions(
        delays.score(model, make_source(spark, flights=[flight(1)])["flights"])
    )
    assert 0 < unseen_score < 1


@pytest.mark.parametrize("tables", ["tiny_tables", "sample_tables"])
def test_fare_model_beats_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    median_sql = f"""SELECT median(CAST(amount AS DOUBLE)) FROM (SELECT DISTINCT * FROM ticket_flights)
               JOIN flights USING (flight_id) WHERE scheduled_departure < '{FORECAST_START}'"""
    median = run_sql(median_sql, data_dir)[0][0].as_py()
    scored = fares.predict_fares(spark, data_dir).toPandas()
    amounts = scored["amount"].astype(float)
    assert (np.isfinite(scored["predicted"]) & (scored["predicted"] >= 0)).all()
    assert (amounts - scored["predicted"]).abs().mean() <= 0.6 * (
        amounts - median
    ).abs().mean()


@pytest.mark.parametrize("predict", [delays.predict_delays, fares.predict_fares])
def test_empty_training_set_raises(spark, predict):
    with pytest.raises(ValueError, match="no rows"):
        predict(spark, make_source(spark, flights=[flight(1, leaves=9000)]))


def test_fare_model_ignores_amounts_of_scored_legs(spark, tiny_tables):
    tables = read_all_tables(spark, tiny_tables)
    is_scored = F.col("flight_id").isin(
        [row.flight_id for row in get_forecast_period_flights(tables).collect()]
    )
    masked_legs = tables["ticket_flights"].withColumn(
        "amount", F.when(~is_scored, F.col("amount"))
    )
    masked_result = fares.predict_fares(spark, tables | {"ticket_flights": masked_legs})
    assert collect_predictions(masked_result) == pytest.approx(
        collect_predictions(fares.predict_fares(spark, tables))
    )


@pytest.mark.parametrize(
    ("tables", "most"), [("sample_tables", 1.1), ("larger_tables", 0.99)]
)
def test_demand_forecast_error_relative_to_mean_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    history = demand.daily_demand(
        spark, data_dir, demand.HISTORY_START, FORECAST_START
    ).toPandas()
    means = history.groupby("city")["legs"].sum() / 55
    result = demand.forecast_city_demand(spark, data_dir).toPandas()
    actual_sql = f"""SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_flights)
                 JOIN flights USING (flight_id) JOIN airports ON airport_code = departure_airport
                 WHERE CAST(scheduled_departure AS DATE) BETWEEN '2016-09-25' AND '2016-10-08'
                   AND city IN {tuple(means.index)}"""
    assert len(result) == 14 * len(means)
    assert result["actual"].sum() == run_sql(actual_sql, data_dir)[0][0].as_py()
    assert (result["forecast"] >= 0).all()
    baseline_error = (result["actual"] - result["city"].map(means)).abs().sum()
    assert (result["actual"] - result["forecast"]).abs().sum() <= most * baseline_error


def test_total_expected_demand_approximates_actual_total(spark, larger_tables):
    result = demand.forecast_city_demand(spark, larger_tables, expected=True).toPandas()
    assert result["forecast"].sum() == pytest.approx(result["actual"].sum(), rel=0.1)


def test_demand_forecast_uses_only_historical_data(spark, tiny_tables):
    tables = read_all_tables(spark, tiny_tables)
    history = tables | {
        "flights": tables["flights"].subtract(get_forecast_period_flights(tables))
    }
    history_result, full_result = (
        collect_predictions(demand.forecast_city_demand(spark, s))
        for s in (history, tables)
    )
    assert history_result == pytest.approx(full_result)


@pytest.mark.parametrize("tables", ["tiny_tables", "sample_tables", "larger_tables"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    result = segments.passenger_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = np.log1p(result[["bookings", "legs", "spent"]].astype(float).to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result["segment"]) == set(range(5))
    centroids = np.array(
        [points[result["segment"] == n].mean(axis=0) for n in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result["segment"]).mean() >= 0.9
    assert (
        distances[np.arange(len(points)), result["segment"]].sum()
        <= 0.3 * (points**2).sum()
    )


@pytest.mark.parametrize("passengers", [[], ["p", "q", None]])
def test_passengers_with_identical_features_form_one_segment(spark, passengers):
    result = segments.passenger_segments(
        spark, make_source(spark, tickets=make_tickets(a=passengers))
    )
    assert collect_sorted(result) == [
        (passenger, 1, 0, 0, 0) for passenger in passengers if passenger
    ]


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_tables", 0.65), ("larger_tables", 0.78)]
)
def test_closure_model_meets_minimum_auc_without_status_columns(
    spark, request, tables, least
):
    companies = read_table(spark, request.getfixturevalue(tables), "companies")
    source = {"companies": companies.drop("status_type", "status_group", "status_date")}
    scored = closures.predict_closures(spark, source)
    assert all(0 <= probability <= 1 for probability in collect_predictions(scored))
    assert area_under_curve(scored, "closed") >= least


def test_identity_matching_recovers_masked_passenger_ids(spark, sample_tables):
    tickets = read_table(spark, sample_tables, "tickets")
    is_masked = (F.xxhash64("ticket_no") % 10 == 0) & (
        F.col("passenger_id") != "0000 000000"
    )
    masked_tickets = tickets.withColumn(
        "passenger_id", F.when(~is_masked, F.col("passenger_id"))
    )
    ground_truth = F.concat(F.lit("document:"), F.replace("passenger_id", F.lit(" ")))
    result = (
        identities.match_identities(spark, {"tickets": masked_tickets})
        .join(
            tickets.withColumns({"truth": ground_truth, "hidden": is_masked}),
            "ticket_no",
        )
        .fillna({"hidden": False})
        .toPandas()
    )
    assert len(result) == tickets.count()
    masked = result[result["hidden"]]
    unmasked = result[~result["hidden"]]
    is_correct = masked["person_id"] == masked["truth"]
    assert is_correct[masked["person_id"].str.startswith("document:")].mean() >= 0.99
    # About 5% of these share only a name with the same person's other tickets.
    has_true_match = masked["truth"].isin(unmasked["truth"])
    assert is_correct[has_true_match].mean() >= 0.92
    assert (is_correct | (masked["namesake"] == masked["truth"]))[
        has_true_match
    ].mean() >= 0.97


def test_identity_match_rules(spark):
    # All names and contacts are synthetic.
    home_phone = '{"phone": "+7 000 111-22-33"}'
    work_phone = '{"phone": "+70009998877"}'
    phone_and_email = '{"phone": "+70009998877", "email": "z@x.example"}'
    cases = {
        ("11", "ANNA ROV", home_phone): ("document:11", "document"),
        (None, " rov  Anna", '{"phone": "80001112233"}'): (
            "document:11",
            "name_and_phone",
        ),
        ("21", "IVAN ROV", home_phone): ("document:21", "document"),
        ("22", "IVAN ROV", home_phone): ("document:22", "document"),
        (None, "IVAN ROV", home_phone): ("ticket:04", "nothing"),
        ("31", "MARIA LEN", '{"email": "m@x.example"}'): ("document:31", "document"),
        ("0", "MARIYA LEN", '{"email": "M@x.example"}'): (
            "document:31",
            "similar_name_and_email",
        ),
        (None, None, '{"email": "m@x.example"}'): ("document:31", "email"),
        ("0 00", "NAME PENDING", '{"email": "m@x.example"}'): ("ticket:08", "nothing"),
        (None, "ZOE KIM", work_phone): ("ticket:09", "other_ticket"),
        (None, "ZOE KIM", phone_and_email): ("ticket:09", "other_ticket"),
        (None, "KIM ZOE", '{"email": "z@x.example"}'): ("ticket:09", "other_ticket"),
    }
    tickets = [
        (f"{n:02}", f"booking{n}", *passenger) for n, passenger in enumerate(cases)
    ]
    result = collect_sorted(
        identities.match_identities(spark, make_source(spark, tickets=tickets))
    )
    assert [row[1:3] for row in result] == list(cases.values())


def test_placeholder_ids_and_name_only_matches_do_not_merge_identities(spark):
    # All names, document numbers and contacts are synthetic.
    names = ["ANNA ROV", "BORIS LEN", "CARL MUT", "DINA SOK"]
    passengers = [
        *(
            (number, name, None)
            for number in ("UNKNOWN", "9999 999999")
            for name in names[:2]
        ),
        *(("1234 567890", name, None) for name in names),
        ("41", "IVAN IVANOV", None),
        *[(None, "IVAN IVANOV", None)] * 2,
        ("42", "OLEG TAN", '{"phone": "+7 000 111 22 33"}'),
        (None, "OLEG TAN", '{"phone": "+44 000 111 22 33"}'),
    ]
    tickets = [
        (f"{n:02}", f"booking{n}", *passenger) for n, passenger in enumerate(passengers)
    ]
    person_ids = collect_sorted(
        identities.match_identities(spark, make_source(spark, tickets=tickets)),
        "person_id",
    )
    assert len(set(person_ids)) == len(passengers)


def test_identity_matching_uses_any_shared_companion_and_transliterated_names(spark):
    # All names, document numbers and contacts are synthetic.
    email = '{"email": "zh@x.example"}'
    tickets = [
        *make_tickets(
            then=["1", "5", "9"],
            now=["2", "5", "8"],
            charter=[f"c{n + 1}" for n in range(60)],
            pair=["c7"],
        ),
        ("known1", "then", "71", "EVA POL"),
        ("known2", "charter", "72", "LEV DUB"),
        ("known3", "alone", "73", "ZHANNA SHCHUKINA", email),
        ("x1", "now", None, "EVA POL"),
        ("x2", "pair", None, "LEV DUB"),
        ("x3", "again", None, "Щукина Жанна", email),
        ("x4", "charter", None, "EVA POL"),
    ]
    result = collect_sorted(
        identities.match_identities(spark, make_source(spark, tickets=tickets))
    )
    assert result[-4:] == [
        ("x1", "document:71", "name_and_companion", None),
        ("x2", "document:72", "name_and_companion", None),
        ("x3", "document:73", "name_and_email", None),
        ("x4", "ticket:x4", "nothing", "document:71"),
    ]
