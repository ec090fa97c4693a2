"""Test the ML models for holdout performance, label leakage and handling of empty training data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from bidsift.models.awards import (
    TARGET_TENDER_TYPES,
    disclosure_gap,
    single_bid_model,
    tender_type_imputation,
    undisclosed_value_model,
)
from tests.builders import NO_PAGE, award, write_snapshot
from tests.compare import expected

MODELS = [single_bid_model, tender_type_imputation, undisclosed_value_model]
PREDICTION_VALIDATORS = {
    single_bid_model: lambda p: 0 <= p <= 1,
    tender_type_imputation: lambda tender_type: tender_type in TARGET_TENDER_TYPES,
    undisclosed_value_model: lambda value_inr: 0 < value_inr < math.inf,
}


def collect_predictions(model, spark, source) -> dict:
    return {row.internal_id: row[-1] for row in model(spark, source).collect()}


def test_single_bid_model_meets_min_auc_and_is_calibrated(spark, sample_release):
    test_pdf = (
        single_bid_model(spark, sample_release).where("split = 'test'").toPandas()
    )
    pos_scores, neg_scores = (
        test_pdf.p_single_bid[test_pdf.label == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.60
    assert abs(test_pdf.p_single_bid.mean() - test_pdf.label.mean()) <= 0.08


def test_tender_type_accuracy_is_at_least_90_percent(spark, sample_release):
    test_pdf = (
        tender_type_imputation(spark, sample_release).where("split = 'test'").toPandas()
    )
    assert (test_pdf.label == test_pdf.predicted_type).mean() >= 0.90


def test_value_model_outperforms_median_baseline(spark, sample_release):
    awards_pdf = (
        undisclosed_value_model(spark, sample_release)
        .where("label IS NOT NULL")
        .toPandas()
    )
    log_labels = np.log(awards_pdf.label.astype(float))
    is_test = awards_pdf.split == "test"
    log_mae = (
        (np.log(awards_pdf.estimated_value_inr) - log_labels)[is_test].abs().mean()
    )
    assert (
        log_mae
        <= 0.8 * (log_labels[~is_test].median() - log_labels[is_test]).abs().mean()
    )


@pytest.mark.parametrize("model", MODELS)
def test_every_edge_case_award_gets_valid_prediction(
    spark, odd_dir, odd_release, model
):
    predictions = collect_predictions(model, spark, odd_release)
    assert set(predictions) == {
        row["internal_id"] for row in expected(odd_dir).rows("fact_award")
    }
    assert all(map(PREDICTION_VALIDATORS[model], predictions.values()))


@pytest.mark.parametrize(
    ("model", "field", "labels"),
    [
        (single_bid_model, "bids", ("1", "4")),
        (tender_type_imputation, "kind", ("Services", "Works")),
        (undisclosed_value_model, "value", ("2000", "9000000")),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, field, labels
):
    def predict(flip_test_labels):
        label_indices = {
            n: (n + (flip_test_labels and n % 5 == 0)) % 2 for n in range(60)
        }
        awards = [
            award(
                n,
                title=["Guards", "Bridge"][n % 2],
                org_name=f"Board {n % 2}",
                **{field: labels[label_index]},
            )
            for n, label_index in label_indices.items()
        ]
        return collect_predictions(
            model,
            spark,
            write_snapshot(tmp_path / str(flip_test_labels), awards=awards),
        )

    baseline = predict(False)
    assert baseline[0] != baseline[1]
    assert predict(True) == baseline


def test_tender_type_imputation_is_case_insensitive(spark, tmp_path):
    train = [
        award(1, title="Guards", kind="Services"),
        award(2, title="Bridge"),
        award(3, title="Bridge"),
    ]
    train += [award(n, title="Guards", kind="Services") for n in (4, 6)]
    unlabelled = [
        award(n, title=title, kind="7")
        for n, title in ((11, "GUARDS"), (12, "guards"), (13, "BRIDGE"))
    ]
    predictions = collect_predictions(
        tender_type_imputation,
        spark,
        write_snapshot(tmp_path, awards=train + unlabelled),
    )
    assert [predictions[n] for n in (11, 12, 13)] == ["Services", "Services", "Works"]


def test_models_return_defaults_without_training_data(spark, tmp_path):
    source = write_snapshot(tmp_path, awards=[award(5), award(6, blob=NO_PAGE)])
    assert [
        set(collect_predictions(model, spark, source).values()) for model in MODELS
    ] == [{0.5}, {"Works"}, {None}]


@pytest.mark.parametrize("model", MODELS)
def test_single_training_example_yields_valid_predictions(spark, tmp_path, model):
    predictions = collect_predictions(
        model,
        spark,
        write_snapshot(tmp_path, awards=[award(1), award(6, blob=NO_PAGE)]),
    )
    assert all(map(PREDICTION_VALIDATORS[model], predictions.values()))


def test_disclosure_gap_estimates_total_of_masked_values(spark, tmp_path):
    rng = random.Random(4)
    base_values = {"Bridge": 5_000_000, "Stationery": 40_000}
    titles = [rng.choice(list(base_values)) for _ in range(6_000)]
    values = [
        round(base_values[title] * rng.lognormvariate(0, 0.7)) for title in titles
    ]
    masked_ids = set(range(0, len(values), 3))
    awards = [
        award(n, title=titles[n], value="" if n in masked_ids else str(value))
        for n, value in enumerate(values)
    ]
    source = write_snapshot(
        tmp_path, awards=[*awards, award(-1, org_name="Open Board")]
    )

    gaps = {row.org_name: row for row in disclosure_gap(spark, source).collect()}
    assert gaps["Odisha"].n_undisclosed == len(masked_ids)
    assert gaps["Odisha"].estimated_gap_inr == pytest.approx(
        sum(values[n] for n in masked_ids), rel=0.1
    )
    assert gaps["Open Board"][2:] == (1, 0, 500_000, 0, 0)
