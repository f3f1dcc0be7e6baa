"""Laws that the analyses keep on any input, and values of their side tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.columns import state_number
from tabular_insights.operators.evaluation import residuals
from tabular_insights.operators.reports import preview
from tabular_insights.plans import basketball, flights, media


def _values(metrics):
    return {r.metric: r.value for r in metrics.collect()}


@pytest.fixture(scope="module")
def tables(spark, root):
    return flights._fw(spark, f"{root}/sf0.001")


@pytest.fixture(scope="module")
def transfers(spark, root):
    return media.transfers_table(spark, f"{root}/odd").cache()


@pytest.mark.parametrize(
    "fit, state, stations, threshold",
    [
        (flights.delay_tree_all_stations, "CA", "all", 35),
        (flights.delay_tree_indexed, "CA", "airport", 25),
        (lambda f, w: flights.delay_forest(f), None, None, 25),
    ],
    ids=["all stations", "indexed", "forest"],
)
def test_delay_classifiers_count_every_example_once(spark, root, fit, state, stations, threshold):
    f, w = flights._fw(spark, f"{root}/sf0.01")
    result = fit(f, w)
    got = _values(result.metrics)
    examples = flights.delay_examples(f, w if stations else None, state, stations or "all", threshold)
    rows, late = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    assert got["train_rows"] + got["test_rows"] == rows and 0 < got["positives"] <= late
    assert got["accuracy"] == pytest.approx(100 * got["correct"] / got["test_rows"])
    assert got["majority_rate"] == pytest.approx(100 * max(got["positives"], got["test_rows"] - got["positives"]) / got["test_rows"])
    assert got["accuracy"] >= got["majority_rate"] - 1
    if "test_error" in got:
        assert got["test_error"] == pytest.approx(1 - got["accuracy"] / 100)
        wrong = result.scored.where("label <> decoded").count()
        assert got["test_error"] == pytest.approx(wrong / got["test_rows"])


def test_linear_summary_agrees_with_the_metrics(tables):
    result = flights.delay_linear(*tables)
    metrics, rows = _values(result.metrics), {r["column"]: r for r in result.tables["test_summary"].collect()}
    scored = np.array([tuple(r) for r in result.scored.select("label", "prediction").collect()])
    for k, name in enumerate(("label", "prediction")):
        own, x = rows[name], scored[:, k]
        assert own["count"] == metrics["test_rows"] == len(x)
        assert [own["mean"], own["stddev"], own["min"], own["max"]] == pytest.approx([x.mean(), x.std(ddof=1), x.min(), x.max()])
    assert rows["label"]["mean"] * rows["label"]["count"] == pytest.approx(metrics["late"])


def test_airport_days_add_up(spark, tables):
    f, w = tables
    rows = flights.airport_day_delays(f, w).collect()
    days = defaultdict(list)
    for r in rows:
        days[r.ORIGIN_AIRPORT_ID].append(r)
    for own in days.values():
        n, late = sum(r.flights for r in own), sum(r.late for r in own)
        for r in own:
            assert 0 <= r.late <= r.flights and (r.adverse_share is None or 0 <= r.adverse_share <= 1)
            if late in (0, n):
                assert r.score is None
            else:
                assert r.score == pytest.approx((r.late * n - r.flights * late) / np.sqrt(float(r.flights) * late * (n - late)))
    copied = flights.airport_day_delays(f, w.unionByName(w.limit(20)))
    assert Counter(map(tuple, copied.collect())) == Counter(map(tuple, rows))


def test_election_scores_cancel_out(transfers):
    rows = media.election_spending(transfers).collect()
    periods = defaultdict(set)
    for r in rows:
        periods[r.federalState].add(r.period)
        quarters = [p // 10 * 4 + p % 10 for p in (r.period, media.STATE_ELECTIONS[r.federalState])]
        assert r.quarters_from_election == quarters[0] - quarters[1]
    assert periods.keys() == media.STATE_ELECTIONS.keys() and len({frozenset(p) for p in periods.values()}) == 1
    for state in periods:
        scores = [r.score for r in rows if r.federalState == state]
        assert None in scores or sum(scores) == pytest.approx(0, abs=1e-9)


def test_transfers_are_encoded_by_their_dictionary(transfers):
    dictionary = media.organisation_media_dictionary(transfers)
    ids = {(r.kind, r.name): r.id for r in dictionary.where("name <> 'unknown'").collect()}
    known = dictionary.where(F.col("name") != min(n for k, n in ids if k == "media"))
    missing = min(n for k, n in ids if k == "media")
    encoded = media.encode_transfers(transfers, known).collect()
    assert len(encoded) == transfers.count() and {r.mediaId for r in encoded if r.media in (None, missing)} == {-1}
    for r in encoded:
        assert r.orgId == ids["organisation", r.organisation]
        assert r.media in (None, missing) or r.mediaId == ids["media", r.media]


def _check_summary(summary, columns):
    for r in summary.collect():
        x = np.array([float(v) for v in columns[r["column"]] if v is not None])
        assert r["count"] == len(x)
        assert [r["mean"], r["stddev"], r["min"], r["max"]] == pytest.approx([x.mean(), x.std(ddof=1), x.min(), x.max()])


def test_summaries_of_outlets_quarters_and_runs(spark, transfers):
    outlets = media.media_profile(transfers).collect()
    _check_summary(media.media_profile_summary(transfers), {c: [r[c] for r in outlets] for c in ("payers", "amount", "pct_sum")})
    quarters = media.quarterly_spend_profile(transfers).collect()
    _check_summary(media.quarterly_spend_summary(transfers), {"total": [r.total for r in quarters if r.period is not None]})
    assert [r.period or 0 for r in quarters] == sorted({r.period or 0 for r in transfers.collect()})
    runs = spark.createDataFrame([(1, 70.5, 80.0), (2, 71.5, None), (3, 69.0, 81.0)], "run int, tree_accuracy double, forest_accuracy double")
    _check_summary(basketball.stability_summary(runs), {"tree_accuracy": [70.5, 71.5, 69.0], "forest_accuracy": [80.0, 81.0]})


def test_accuracies_survive_the_file(spark, scratch):
    from tabular_insights.sources.stability import read_stability_samples, stability_spread, write_stability_samples

    runs = spark.createDataFrame([(1, 70.5, 80.25), (2, 71.0, None)], "run int, tree_accuracy double, forest_accuracy double")
    write_stability_samples(runs, f"{scratch}/samples")
    samples = read_stability_samples(spark, f"{scratch}/samples")
    assert {tuple(r) for r in samples.collect()} == {(70.5, 80.25), (71.0, None)}
    _check_summary(stability_spread(samples.where("forestSamples is null or true")).where("count > 1"), {"treeSamples": [70.5, 71.0]})


def test_small_report_helpers(spark):
    states = spark.createDataFrame([("AT-6",), ("AT-12",), ("AT-",), (None,)], "s string")
    assert [r[0] for r in states.select(state_number("s")).collect()] == [6, 12, None, None]
    scored = spark.createDataFrame([(3.0, 1.0), (1.0, 2.5), (2.0, 2.0)], "label double, prediction double")
    assert [r.residual for r in preview(residuals(scored), ["label"], 2).collect()] == [-1.5, 0.0]


def test_trend_residuals_are_amounts_less_predictions(spark, root):
    _, rest = media.state_spend_trend(media.transfers_table(spark, f"{root}/sf0.01"))
    rows = rest.collect()
    assert all(r.residual == pytest.approx(float(r.amount) - r.prediction) for r in rows)
    assert sum(r.residual for r in rows) == pytest.approx(0, abs=1e-6 * sum(abs(r.residual) for r in rows))
