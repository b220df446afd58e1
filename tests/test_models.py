"""Evaluate the models on held-out data and compare the tariff fit with NumPy's least squares."""

from datetime import date

import numpy as np
import pytest

from docktally import Books
from docktally.functions.expressions import with_columns
from docktally.models import anomalies, classifier, lateness, tariff_fit, verdicts
from docktally.queries.estimates import PREDICTION_CUTOFF, implied_tariff_fit
from tests import samples
from tests.comparison import assert_same_rows, get_expected_result
from tests.samples import make_invoice_line, collect_by_key, make_shipment

DATE_BEFORE_ALL_DATA = date(2000, 1, 1)


@pytest.fixture(scope="module")
def audited(spark, year_dir):
    return Books(spark, year_dir).audit(verdicts.MODEL_COLUMNS).lines


def macro_f1_score(y_true, y_pred) -> float:
    frequent_labels = [
        label for label, support in y_true.value_counts().items() if support >= 20
    ]
    scores = (
        2
        * ((y_true == label) & (y_pred == label)).sum()
        / ((y_true == label).sum() + (y_pred == label).sum())
        for label in frequent_labels
    )
    return sum(scores) / len(frequent_labels)


def roc_auc_score(y_true, y_score) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_predicted_verdicts_outperform_rule_based_audit(audited):
    lines = audited.toPandas()
    predictions = verdicts.predict_verdicts(audited, PREDICTION_CUTOFF).toPandas()
    scored = predictions.dropna().merge(lines[["invoice_line_id", "exception_type"]])

    holdout = lines[lines.invoice_date >= PREDICTION_CUTOFF]
    assert sorted(predictions.invoice_line_id) == sorted(holdout.invoice_line_id)
    assert predictions.confidence.between(0, 1).all()
    baseline_f1 = macro_f1_score(scored.error_label, scored.exception_type)
    assert macro_f1_score(scored.error_label, scored.predicted_label) > baseline_f1


def test_learned_attribution_outperforms_rule_baseline(audited):
    lines = verdicts.attribute_overcharges(audited, PREDICTION_CUTOFF).toPandas()
    scored = lines[lines.error_label.isin(["dim_misapplication", "weight_discrepancy"])]

    assert lines.dim_probability.between(0, 1).all()
    assert (scored.predicted_rule == scored.error_label).mean() > (
        scored.rule == scored.error_label
    ).mean()


def test_holdout_labels_do_not_leak_into_predictions(audited):
    relabel_expr = (
        f"IF(invoice_date < '{PREDICTION_CUTOFF}', error_label, 'weight_discrepancy')"
    )
    relabelled_df = with_columns(audited, error_label=relabel_expr)
    expected_df, actual_df = (
        verdicts.predict_verdicts(df, PREDICTION_CUTOFF)
        for df in (audited, relabelled_df)
    )
    assert_same_rows(expected_df.drop("error_label"), actual_df.drop("error_label"))


def test_models_fall_back_to_defaults_without_training_data(spark, card, audited):
    predictions_df = verdicts.predict_verdicts(audited, DATE_BEFORE_ALL_DATA)
    assert predictions_df.select(
        "predicted_label", "confidence"
    ).distinct().collect() == [("none", 0)]
    attributed_df = verdicts.attribute_overcharges(audited, DATE_BEFORE_ALL_DATA)
    assert attributed_df.selectExpr("predicted_rule = rule").distinct().collect() == [
        (True,)
    ]
    risk_df = lateness.predict_lateness(
        samples.make_rated_shipments(spark, card, [make_shipment()]),
        DATE_BEFORE_ALL_DATA,
    )
    assert risk_df.first().late_probability == 0.5


def test_rare_error_class_is_learned_despite_high_cardinality_free_text_labels(spark):
    lines = spark.range(81_060).selectExpr(
        "id AS invoice_line_id",
        f"date_add(DATE '{PREDICTION_CUTOFF}', IF(id < 81030, -1, 0)) AS invoice_date",
        "IF(id < 81000, 'none', 'rate_variance') AS exception_type",
        "IF(id BETWEEN 50000 AND 80999, concat('note ', id % 1000), exception_type) AS error_label",
        *(f"false AS {name}" for name in ("overbilled", "flag_dim_misapplication")),
        *(f"'any' AS {name}" for name in ("service", "origin_dc")),
        *(f"int(NULL) AS {name}" for name in ("first_hit", "last_hit", "excess_lb")),
    )
    predictions_df = verdicts.predict_verdicts(lines, PREDICTION_CUTOFF)
    assert predictions_df.groupBy("predicted_label").count().collect() == [
        ("rate_variance", 30)
    ]


def test_rarest_value_of_high_cardinality_feature_affects_prediction(spark):
    shipments = with_columns(
        spark.range(5000 * 40 - 10),
        site="id div 40",
        late="id div 40 = 4999 OR id % 10 = 0",
        tokens=classifier.feature_tokens_expr(site="id div 40"),
    )
    scored_df = classifier.predict(
        shipments, "late", shipments.where("id IN (0, 199989)"), shrinkage=5.0
    )
    typical_prob, rare_prob = (
        row.probability for row in scored_df.orderBy("site").collect()
    )
    assert typical_prob == pytest.approx(0.1, abs=0.01) and rare_prob > 0.5


def test_lateness_auc_exceeds_per_service_baseline(spark, year_dir):
    shipments = get_expected_result(year_dir, "rate_manifest").to_pandas()
    train = shipments[
        (shipments.ship_date < PREDICTION_CUTOFF) & shipments.actual_days.notna()
    ]
    predictions = lateness.predict_lateness(
        Books(spark, year_dir).shipments, PREDICTION_CUTOFF
    ).toPandas()
    labelled = predictions.dropna()
    y_true = labelled.was_late.astype(bool)
    late_rate_by_service = train.groupby("service").delivered_late.mean()

    assert len(predictions) == (shipments.ship_date >= PREDICTION_CUTOFF).sum()
    assert predictions.late_probability.between(0, 1).all()
    baseline_auc = roc_auc_score(y_true, labelled.service.map(late_rate_by_service))
    assert roc_auc_score(y_true, labelled.late_probability) > baseline_auc + 0.03


@pytest.mark.parametrize("books_dir", ["year_dir", "awkward_dir"])
def test_fitted_tariffs_match_numpy_least_squares(spark, request, books_dir):
    input_dir = request.getfixturevalue(books_dir)
    lines = get_expected_result(input_dir, "audited_lines").to_pandas()
    lines = lines[
        lines.matched & lines.zone_billed.notna() & ~lines.flag_duplicate_billing
    ]
    fits = {
        (row.service, row.tier): row
        for row in implied_tariff_fit(spark, input_dir).collect()
    }

    for key, group in lines.groupby(["service", "tier"]):
        z = group.zone_billed - 2
        w = group.billed_weight_lb
        coefficients, _, rank, _ = np.linalg.lstsq(
            np.c_[np.ones(len(z)), z, w, z * w], group.billed_base
        )
        expected = (
            pytest.approx(list(coefficients), abs=1e-7) if rank == 4 else [None] * 4
        )
        fit = fits.pop(key)
        assert (fit.lines, list(fit[3:])) == (len(group), expected)
    assert not fits


def test_rank_deficient_tariff_fit_is_null(spark):
    grid_df = spark.range(6000).selectExpr("id % 7 + 2 AS z", "id % 60 + 1 AS w")
    subset_filters = {
        "grid": "true",
        "one zone": "z = 5",
        "one weight": "w = 9",
        "diagonal": "w = 3 * z",
        "cross": "z = 5 OR w = 9",
        "corners": "z IN (7, 8) AND w IN (59, 60)",
    }
    subset_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in subset_filters.items()
    )
    lines = with_columns(
        grid_df,
        service=f"explode(array_compact(array({subset_exprs})))",
        tier="'LIST'",
        matched="true",
        is_duplicate="false",
        zone_billed="z",
        billed_weight_lb="double(w)",
        billed_base="9D + 2 * (z - 2) + w * (0.5D + 0.25D * (z - 2))",
    )
    fits = collect_by_key(tariff_fit.fit_tariffs(lines), "service")

    assert {name for name, fit in fits.items() if fit.fitted_a is not None} == {
        "grid",
        "corners",
    }
    for name in ("grid", "corners"):
        assert list(fits[name][3:]) == pytest.approx([9, 2, 0.5, 0.25])


def test_overcharges_missed_by_audit_rules_rank_first(spark, card, tmp_path):
    rows = [
        make_shipment(f"{n:03}", manifest_weight_lb=1.0 + n % 40) for n in range(300)
    ]
    lines = [
        make_invoice_line(shipment, int(shipment.tracking_id))
        for shipment in samples.make_rated_shipments(spark, card, rows).collect()
    ]

    def inject_overcharge(index: int, *columns: str, **overrides) -> None:
        lines[index] |= {
            column: lines[index][column] + 9 for column in columns
        } | overrides

    inject_overcharge(0, "billed_accessorials", "billed_total", zone_billed=8)
    inject_overcharge(1, "billed_total")
    for index in range(2, 32):
        inject_overcharge(index, "billed_accessorials", "billed_total")
    inject_overcharge(32, "billed_base", "billed_total")
    books = Books(spark, samples.write_input_tables(tmp_path, rows, lines))
    ranked = anomalies.score_anomalies(books.screened).orderBy("position").collect()

    assert [row.position for row in ranked] == list(range(1, 300))
    assert [row.invoice_line_id for row in ranked[:32]] == list(range(32))
    assert [row.main_signal for row in ranked[:3]] == [
        "zone_above_manifest",
        "total_above_its_parts",
        "fees_above_contract",
    ]
    assert {(row.anomaly_score, row.main_signal) for row in ranked[32:]} == {(0, None)}


def test_injected_overcharges_rank_above_unmatched_lines_and_small_variances(
    spark, year_dir
):
    books = Books(spark, year_dir)
    injected_expr = "invoice_line_id % 997 = 0"
    books.invoices = with_columns(
        books.invoices, billed_total=f"billed_total + IF({injected_expr}, 6, 0)"
    )
    ranked = with_columns(
        anomalies.score_anomalies(books.screened), planted=injected_expr
    ).toPandas()

    overcharged = ranked[ranked.planted & (ranked.variance_usd >= 6)]
    benign = ranked[ranked.variance_usd.isna() | (ranked.variance_usd < 1)]
    assert len(overcharged) > 10 and ranked.variance_usd.isna().any()
    assert overcharged.position.max() < benign.position.min()
