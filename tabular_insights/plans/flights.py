"""Flight-delay analyses: will a departure be late, given its schedule, route
and the day's weather?

Examples pair each flown departure with the weather of the stations reporting
on its date. The weather table is a fixed reference table (stations x days);
its size is checked before it is broadcast, so the fan-out join never
shuffles the flights. Train/test splits hash the whole flight row with the
seed, so copies of a flight stay together and the split does not depend on
partitioning.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import hhmm_to_hour, is_late, threshold_label, unit_hash
from ..operators.aggregates import describe_columns
from ..operators.evaluation import (
    classification_aggs,
    classification_error,
    coefficient_table,
    importance_table,
    regression_aggs,
    threshold_hits,
    tree_rules,
)
from ..operators.features import assemble_features, decode_labels, index_labels
from ..operators.filters import (
    adverse_condition,
    drop_cancelled,
    fill_missing,
    filter_adverse_weather,
    filter_airport_stations,
    filter_outcomes,
    filter_region,
)
from ..operators.joins import broadcast_if_small, spread
from ..operators.models import (
    FitResult,
    fit_forest,
    fit_tree_regressor,
)
from ..operators.paired import (
    LinearFit,
    PairedExamples,
    PairedTree,
    fit_paired_linear,
    fit_paired_trees,
    judge_chances,
    logistic_loss,
    paired_examples,
    split_points,
    squared_loss,
)
from ..operators.reports import prediction_series
from ..schemas import FLIGHTS, WEATHER
from ..session import cached, read_table
from ..sources.flights import (
    FLIGHT_OUTPUT,
    dated_weather,
    flown_flights,
    load_flights,
    load_weather,
    parse_iso_date,
    select_renamed,
)
from ..sources.transfers import conform

# Feature sets, in vector order.
SCHEDULE_FEATURES = [
    "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "AIRLINE_ID", "ORIGIN_AIRPORT_ID",
    "DEST_AIRPORT_ID", "dep_hour", "DISTANCE_GROUP",
]
WEATHER_FEATURES = [
    "PRCP", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN", "WESF",
    "WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT07", "WT08", "WT11",
]
ALL_FEATURES = SCHEDULE_FEATURES + WEATHER_FEATURES
NO_MONTH_FEATURES = ALL_FEATURES[1:]
ROUTE_WEATHER_FEATURES = ["AIRLINE_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "DISTANCE_GROUP"] + WEATHER_FEATURES

DAY_MEASURES = ["PRCP", "SNOW", "SNWD", "TAVG", "TMAX", "TMIN", "WESF"]
DAY_FLAGS = ["WT01", "WT02", "WT03", "WT04", "WT05", "WT06", "WT07", "WT08", "WT11"]

RAW_FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]

# Examples in a partition that a fit keeps in memory, where each takes a few hundred bytes.
KEPT_ROWS = 1_000_000


def _flown(flights: DataFrame, state: str | None, months=None) -> DataFrame:
    f = drop_cancelled(conform(flights, FLIGHTS))
    if state is not None:
        f = filter_region(f, "ORIGIN_STATE_ABR", state)
    if months is not None:
        f = f.filter(F.col("MONTH").isin(*months))
    return f


def station_weather(weather: DataFrame, stations: str = "all") -> DataFrame:
    """Typed weather rows with the parsed date as ``_date``, of all or of airport stations."""
    w = dated_weather(weather)
    if stations == "airport":
        w = filter_airport_stations(w)
    elif stations != "all":
        raise ValueError("stations must be 'all' or 'airport'")
    return w


def example_sides(
    flights: DataFrame,
    weather: DataFrame | None,
    state: str | None = "CA",
    stations: str = "airport",
    threshold: float = 10,
    train: float | None = None,
    seed: int = 42,
    months=None,
    part_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """The two tables whose rows of one ``fl_date`` are paired as examples: labelled flown
    departures and the weather of the chosen stations. NULL or NaN features are 0.
    ``part_rows`` limits the departures in a partition."""
    f = _flown(flights, state, months)
    cols = [
        threshold_label("DEP_DELAY", threshold).alias("label"),
        "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "AIRLINE_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
        hhmm_to_hour("CRS_DEP_TIME").alias("dep_hour"),
        "DISTANCE_GROUP",
        parse_iso_date("FL_DATE").alias("fl_date"),
    ]
    if train is not None:
        cols.append((unit_hash(seed, *RAW_FLIGHT_COLUMNS) < F.lit(float(train))).alias("is_train"))
    departures = fill_missing(spread(f.select(*cols), part_rows=part_rows), 0, SCHEDULE_FEATURES)
    if weather is None:
        return departures, None
    w = station_weather(weather, stations).filter(F.col("_date").isNotNull()).select(
        "STATION", F.col("_date").alias("fl_date"), *[F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES]
    )
    return departures, fill_missing(w, 0, WEATHER_FEATURES)


def pair_sides(departures: DataFrame, stations: DataFrame | None) -> DataFrame:
    """Every departure with every station's weather of its date."""
    tail = ["is_train"] if "is_train" in departures.columns else []
    if stations is None:
        return departures.select("fl_date", "label", *SCHEDULE_FEATURES, *tail)
    pairs = departures.join(broadcast_if_small(stations), "fl_date")
    return pairs.select("STATION", "fl_date", "label", *ALL_FEATURES, *tail)


def delay_examples(
    flights: DataFrame,
    weather: DataFrame | None,
    state: str | None = "CA",
    stations: str = "airport",
    threshold: float = 10,
    train: float | None = None,
    seed: int = 42,
    months=None,
    part_rows: int | None = None,
) -> DataFrame:
    """Labelled examples: flown departures, each paired with every chosen
    station's weather row of its date (``weather=None`` gives schedule features
    only). NULL or NaN features become 0; with ``train`` set, ``is_train``
    marks the seeded split of flights. ``part_rows`` limits the departures in a partition."""
    return pair_sides(*example_sides(flights, weather, state, stations, threshold, train, seed, months, part_rows))


def training_pairs(departures: DataFrame, stations: DataFrame, features, label: str = "label") -> PairedExamples:
    """The training examples of both sides in blocks, which are far smaller than the pairs."""
    return paired_examples(
        departures.filter("is_train"), stations, "fl_date",
        [c for c in features if c in SCHEDULE_FEATURES], [c for c in features if c in WEATHER_FEATURES], label,
    )


def fit_and_score(examples: DataFrame, features, fit, prepare=None):
    """Assemble, cache the narrow feature table, fit on the train rows and
    score every row. ``prepare`` may add columns (such as an indexed label)
    from the cached table. The caller releases the cache with ``unpersist``."""
    data = assemble_features(examples, features).drop(*features)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    ready = prepare(data) if prepare else data
    model = fit(ready.filter(F.col("is_train")))
    return data, model, model.transform(ready)


def _eager_metrics(scored: DataFrame, aggs: dict) -> DataFrame:
    row = scored.agg(*[c.alias(n) for n, c in aggs.items()]).first()
    spark = scored.sparkSession
    return spark.createDataFrame([(k, None if row[k] is None else float(row[k])) for k in aggs], "metric string, value double")


def classify(
    examples: DataFrame,
    features,
    fit,
    index_label: bool = False,
    extra: dict | None = None,
) -> FitResult:
    """Fit a classifier on the train rows and report it on the test rows.

    With ``index_label`` the label is indexed by descending frequency over all
    examples before the fit, and predictions are decoded back to the label.
    """
    pred_col = "prediction"
    indexer = None
    prepare = None
    fit_on = fit
    if index_label:
        holder = {}

        def prepare(data):
            holder["indexer"] = index_labels("label", "indexedLabel").fit(data)
            return holder["indexer"].transform(data)

        def fit_on(df):
            return fit(df, label="indexedLabel")

    data, model, scored = fit_and_score(examples, features, fit_on, prepare=prepare)
    if index_label:
        indexer = holder["indexer"]
        scored = decode_labels(indexer.labelsArray[0], "prediction", "predictedLabel").transform(scored)
        scored = scored.withColumn("decoded", F.col("predictedLabel").cast("double"))
        pred_col = "decoded"
    test = ~F.col("is_train")
    aggs = {"train_rows": F.count_if(F.col("is_train"))} | classification_aggs("label", pred_col, test)
    if extra:
        aggs |= extra
    if index_label:
        aggs["test_error"] = classification_error("label", pred_col, test)
    metrics = _eager_metrics(scored, aggs)
    data.unpersist()
    return FitResult(metrics, model, scored.filter(test), list(features))


# --- analyses -------------------------------------------------------------------


def _linear_fit(departures: DataFrame, stations: DataFrame, features, loss) -> LinearFit:
    pairs = training_pairs(departures, stations, features)
    with cached(pairs.blocks):
        return fit_paired_linear(pairs, [loss])


def delay_linear(flights, weather, threshold=35, train=0.2, seed=42, state="CA") -> FitResult:
    """Least squares on a 0/1 late label, all-station weather, 23 features."""
    spark = flights.sparkSession
    sides = example_sides(flights, weather, state, "all", threshold, train, seed)
    model = _linear_fit(*sides, NO_MONTH_FEATURES, squared_loss)
    ex = pair_sides(*sides)
    scored = ex.withColumn("prediction", model.score())
    is_tr = F.col("is_train")
    aggs = {
        "train_rows": F.count_if(is_tr),
        "test_rows": F.count_if(~is_tr),
        **regression_aggs(rows=is_tr),
        **threshold_hits(rows=~is_tr),
    }
    res = FitResult(_eager_metrics(scored, aggs), model, scored.filter(~is_tr), NO_MONTH_FEATURES)
    res.tables["coefficients"] = coefficient_table(spark, model, NO_MONTH_FEATURES)
    res.tables["feature_summary"] = describe_columns(ex, ["label", *NO_MONTH_FEATURES])
    res.tables["test_summary"] = describe_columns(res.scored, ["label", "prediction"])
    return res


def delay_logistic(flights, weather, threshold=10, train=0.3, seed=42, state="CA") -> FitResult:
    """Unregularised logistic regression, airport stations, 20 features."""
    sides = example_sides(flights, weather, state, "airport", threshold, train, seed)
    model = _linear_fit(*sides, ROUTE_WEATHER_FEATURES, logistic_loss)
    ex = pair_sides(*sides)
    res = _test_report(ex.withColumn("prediction", (model.score() > 0).cast("double")), model, ROUTE_WEATHER_FEATURES)
    res.tables["coefficients"] = coefficient_table(flights.sparkSession, model, ROUTE_WEATHER_FEATURES)
    res.tables["feature_summary"] = describe_columns(ex, ["label", *ROUTE_WEATHER_FEATURES])
    return res


def _paired_tree(departures: DataFrame, stations: DataFrame, features, depth: int, bins: int, label: str = "label") -> PairedTree:
    pairs = training_pairs(departures, stations, features, label)
    points = split_points(departures.filter("is_train"), pairs.left, bins) | split_points(stations, pairs.right, bins)
    with cached(pairs.blocks):
        return fit_paired_trees(pairs, points, depth)[0]


def _test_report(scored: DataFrame, model, features, prediction: str = "prediction", extra: dict | None = None) -> FitResult:
    """Metrics of scored examples. They are scored while they are counted, and not kept."""
    test = ~F.col("is_train")
    aggs = {"train_rows": F.count_if(F.col("is_train"))} | classification_aggs("label", prediction, test) | (extra or {})
    return FitResult(_eager_metrics(scored, aggs), model, scored.filter(test), list(features))


def delay_tree(flights, weather, threshold=10, train=0.3, seed=42, state="CA", depth=3, bins=200) -> FitResult:
    """Gini tree, airport stations, 20 continuous features."""
    sides = example_sides(flights, weather, state, "airport", threshold, train, seed)
    tree = _paired_tree(*sides, ROUTE_WEATHER_FEATURES, depth, bins)
    res = _test_report(pair_sides(*sides).withColumn("prediction", tree.predict()), tree, tree.features)
    res.tables["importances"] = importance_table(flights.sparkSession, tree, tree.features)
    return res


def delay_tree_all_stations(flights, weather, threshold=35, train=0.5, seed=42, state="CA", depth=5, bins=32) -> FitResult:
    """Gini tree, all stations, 24 features."""
    sides = example_sides(flights, weather, state, "all", threshold, train, seed)
    tree = _paired_tree(*sides, ALL_FEATURES, depth, bins)
    res = _test_report(pair_sides(*sides).withColumn("prediction", tree.predict()), tree, tree.features)
    res.tables["rules"] = tree_rules(flights.sparkSession, tree, tree.features)
    return res


def delay_tree_indexed(flights, weather, threshold=25, train=0.7, seed=42, state="CA", depth=5, bins=32) -> FitResult:
    """Default Gini tree (depth 5, 32 bins) on frequency-indexed labels, airport stations, 24 features."""
    departures, stations = example_sides(flights, weather, state, "airport", threshold, train, seed)
    examples = pair_sides(departures, stations)
    indexer = index_labels("label", "indexedLabel").fit(examples)
    tree = _paired_tree(indexer.transform(departures), stations, ALL_FEATURES, depth, bins, "indexedLabel")
    scored = decode_labels(indexer.labels, "prediction", "predictedLabel").transform(examples.withColumn("prediction", tree.predict()))
    scored = scored.withColumn("decoded", F.col("predictedLabel").cast("double"))
    error = {"test_error": classification_error("label", "decoded", ~F.col("is_train"))}
    res = _test_report(scored, tree, tree.features, "decoded", error)
    res.tables["importances"] = importance_table(flights.sparkSession, tree, tree.features)
    return res


def delay_forest(flights, threshold=25, train=0.7, seed=42, trees=20) -> FitResult:
    """Random forest on schedule and route features, all origins, no weather."""
    ex = delay_examples(flights, None, None, "all", threshold, train, seed, part_rows=KEPT_ROWS)
    res = classify(ex, SCHEDULE_FEATURES, lambda d, label="label": fit_forest(d, label, trees=trees, seed=seed), index_label=True)
    spark = flights.sparkSession
    res.tables["importances"] = importance_table(spark, res.model, SCHEDULE_FEATURES)
    res.tables["rules"] = tree_rules(spark, res.model, SCHEDULE_FEATURES)
    return res


def delay_tree_regression(flights, months=(1, 2, 3), threshold=35, train=0.7, seed=42, depth=3, bins=50) -> FitResult:
    """Variance tree on a 0/1 late label from schedule features, scored on test rows."""
    spark = flights.sparkSession
    ex = delay_examples(flights, None, None, "all", threshold, train, seed, months, KEPT_ROWS)
    data, model, scored = fit_and_score(ex, SCHEDULE_FEATURES, lambda d: fit_tree_regressor(d, depth=depth, bins=bins, seed=seed))
    te = ~F.col("is_train")
    aggs = {
        "train_rows": F.count_if(~te),
        "test_rows": F.count_if(te),
        **regression_aggs(prefix="test_", rows=te),
        "test_label_mean": F.avg(F.when(te, F.col("label"))),
    }
    metrics = _eager_metrics(scored, aggs)
    data.unpersist()
    res = FitResult(metrics, model, scored.filter(te), SCHEDULE_FEATURES)
    res.tables["rules"] = tree_rules(spark, model, SCHEDULE_FEATURES)
    res.tables["summary"] = describe_columns(res.scored, ["label", "prediction"])
    return res


def hit_series(flights, weather, n=500, **kw) -> DataFrame:
    """The first ``n`` late test flights the linear model scores at least 0.5, as ``(x, label, prediction)``."""
    res = delay_linear(flights, weather, **kw)
    hits = filter_outcomes(res.scored, "hit")
    return prediction_series(hits, "prediction", n, extra=("STATION", "fl_date", "label", "prediction"), tiebreak=("STATION", "fl_date"))


def score_delay_examples(flights, weather, intercept: float, coefficients, threshold=35, state="CA") -> DataFrame:
    """Score all-station examples with a given linear model as a column expression."""
    if len(coefficients) != len(NO_MONTH_FEATURES):
        raise ValueError(f"expected {len(NO_MONTH_FEATURES)} coefficients")
    ex = delay_examples(flights, weather, state, "all", threshold)
    pred = F.lit(float(intercept))
    for name, c in zip(NO_MONTH_FEATURES, coefficients):
        pred = pred + F.lit(float(c)) * F.col(name).cast("double")
    return ex.select("STATION", "fl_date", "label", pred.alias("prediction"))


def flight_weather_profile(flights, weather, threshold=35, state="CA") -> DataFrame:
    """Summary statistics of the label and the 24 features over all-station examples.

    An example is a flight with one station's weather of its date. Flights and weather are
    summarised per date first; a date then counts as often as it has such pairs, so the
    pairs themselves are never built. Statistics of no examples are NULL, with count 0.
    """
    names = ["label", *ALL_FEATURES]
    departures = delay_examples(flights, None, state, "all", threshold)
    stations = station_weather(weather).select(F.col("_date").alias("fl_date"), *[F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES])
    sides = [
        _summaries_by_date(departures, ["label", *SCHEDULE_FEATURES], "departures"),
        _summaries_by_date(fill_missing(stations, 0, WEATHER_FEATURES), WEATHER_FEATURES, "stations"),
    ]
    days = sides[0].join(sides[1], "fl_date").select(
        (F.col("departures_n") * F.col("stations_n")).alias("n"), F.inline(F.concat("departures_of", "stations_of"))
    )
    # Distances from the column's minimum keep the sums of squares exact for constant columns.
    lowest = days.withColumn("low", F.min("min").over(Window.partitionBy("column"))).withColumn("above", F.col("mean") - F.col("low"))
    count, above = F.sum("n"), F.sum(F.col("n") * F.col("above"))
    squares = F.sum(F.col("n") * (F.col("variance") + F.col("above") * F.col("above"))) - above * above / count
    summary = lowest.groupBy("column").agg(
        count.alias("count"),
        (F.min("low") + above / count).alias("mean"),
        F.sqrt(F.try_divide(F.greatest(squares, F.lit(0.0)), count - 1)).alias("stddev"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    )
    listed = flights.sparkSession.createDataFrame(list(enumerate(names)), "position int, column string")
    ordered = listed.join(summary, "column", "left").orderBy("position")
    return ordered.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "stddev", "min", "max")


def _summaries_by_date(df: DataFrame, cols, name: str) -> DataFrame:
    """Rows of each date (``<name>_n``) and the moments of its columns (``<name>_of``)."""
    values = [(c, F.col(c).cast("double")) for c in cols]
    moments = [
        F.struct(F.lit(c).alias("column"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance"), F.min(x).alias("min"), F.max(x).alias("max"))
        for c, x in values
    ]
    return df.where("fl_date is not null").groupBy("fl_date").agg(F.count(F.lit(1)).alias(f"{name}_n"), F.array(*moments).alias(f"{name}_of"))


def daily_weather(weather: DataFrame, stations: str = "all") -> DataFrame:
    """One row per parsed date: mean of each measure, 1 when any row has a flag."""
    w = station_weather(weather, stations).filter(F.col("_date").isNotNull())
    return w.groupBy("_date").agg(
        *[F.avg(c).alias(c) for c in DAY_MEASURES],
        *[F.coalesce(F.max(F.when(F.col(c) == 1, 1)), F.lit(0)).cast("int").alias(c) for c in DAY_FLAGS],
    )


def flight_weather_daily(flights, weather, stations="all") -> DataFrame:
    """Each flown departure with its day's weather summarised over stations."""
    f = flown_flights(flights)
    d = daily_weather(weather, stations)
    joined = f.join(broadcast_if_small(d.withColumnRenamed("_date", "_fl_date")), "_fl_date")
    return select_renamed(joined, FLIGHT_OUTPUT + DAY_MEASURES + DAY_FLAGS, {"_fl_date": "flight_date"})


def join_daily_weather(flights: DataFrame, weather: DataFrame, grain: str = "station", stations: str = "all") -> DataFrame:
    """Flown departures with the weather of their date.

    ``grain='station'`` pairs each flight with every chosen station's row of
    the day, so a flight repeats once per station; ``grain='day'`` first
    summarises the day over stations (mean measures, any flag) and keeps one
    row per flight.
    """
    if grain == "day":
        return flight_weather_daily(flights, weather, stations)
    if grain != "station":
        raise ValueError("grain must be 'station' or 'day'")
    f = flown_flights(flights)
    w = station_weather(weather, stations).filter(F.col("_date").isNotNull()).drop("DATE")
    joined = f.join(broadcast_if_small(w.withColumnRenamed("_date", "_fl_date")), "_fl_date")
    cols = FLIGHT_OUTPUT + ["STATION", "NAME"] + [c for c in w.columns if c not in ("STATION", "NAME", "_date")]
    return select_renamed(joined, cols, {"_fl_date": "flight_date"})


def adverse_weather_days(weather: DataFrame) -> DataFrame:
    """Station-days with precipitation or an adverse weather-type flag."""
    return filter_adverse_weather(conform(weather, WEATHER))


DELAY_THRESHOLDS = (10, 25, 35)


def delay_label_rates(flights: DataFrame, thresholds=DELAY_THRESHOLDS) -> DataFrame:
    """Share of flown departures late beyond each threshold, per month."""
    f = drop_cancelled(conform(flights, FLIGHTS))
    per_month = f.groupBy("MONTH").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.count_if(is_late("DEP_DELAY", t)).alias(f"late_{t}") for t in thresholds],
    )
    stacked = per_month.select(
        "MONTH",
        "flights",
        F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"late_{t}").alias("late")) for t in thresholds])).alias("s"),
    )
    return stacked.select(
        "MONTH", F.col("s.threshold").cast("int").alias("threshold"), "flights", F.col("s.late").alias("late"),
        (F.col("s.late") / F.col("flights")).alias("share"),
    )


def delay_rate_by_weather(flights: DataFrame, weather: DataFrame, thresholds=DELAY_THRESHOLDS) -> DataFrame:
    """Late-departure rates on days with and without adverse airport weather."""
    w = station_weather(weather, "airport").filter(F.col("_date").isNotNull())
    days = w.groupBy("_date").agg(F.max(adverse_condition()).alias("adverse"))
    f = drop_cancelled(conform(flights, FLIGHTS)).withColumn("_date", parse_iso_date("FL_DATE"))
    joined = f.join(broadcast_if_small(days), "_date")
    out = joined.groupBy("adverse").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.count_if(is_late("DEP_DELAY", t)).alias(f"late{t}") for t in thresholds],
    )
    return out.select("adverse", "flights", *[f"late{t}" for t in thresholds],
                      *[(F.col(f"late{t}") / F.col("flights")).alias(f"rate{t}") for t in thresholds])


def airline_punctuality(flights: DataFrame, threshold: float = 10) -> DataFrame:
    """How often each airline leaves late, against the other airlines at the same airports
    on the same days.

    Flights are counted per airport, day and airline first; an airline's expectation there
    is the late share of all others. A positive ``excess`` marks an airline that is late
    more often than others in the same place and weather.
    """
    day = ["ORIGIN_AIRPORT_ID", "YEAR", "MONTH", "DAY_OF_MONTH"]
    own = drop_cancelled(conform(flights, FLIGHTS)).groupBy(*day, "AIRLINE_ID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_late("DEP_DELAY", threshold)).alias("late_n")
    )
    everyone = own.groupBy(*day).agg(F.sum("n").alias("all_n"), F.sum("late_n").alias("all_late"))
    others = F.col("all_n") - F.col("n")
    expected = F.try_divide(F.col("n") * (F.col("all_late") - F.col("late_n")), others)
    per_airline = own.join(everyone, day).groupBy("AIRLINE_ID").agg(
        F.sum("n").alias("flights"),
        F.coalesce(F.sum(F.when(others > 0, F.col("n"))), F.lit(0)).alias("compared"),
        F.coalesce(F.sum(F.when(others > 0, F.col("late_n"))), F.lit(0)).alias("late"),
        F.coalesce(F.sum(expected), F.lit(0.0)).alias("expected"),
    )
    return per_airline.withColumn("excess", F.try_divide(F.col("late") - F.col("expected"), F.col("compared")))


def run_airline_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late departures of every airline against those of the others."""
    return airline_punctuality(read_table(spark, tables_dir, "flights"))


def delay_percentiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per airline.

    ``percentile_approx`` merges per-partition sketches, so one large airline
    does not land in a single task; rank error is at most ``n / accuracy``.
    """
    f = drop_cancelled(conform(flights, FLIGHTS)).filter(F.col("DEP_DELAY").isNotNull() & ~F.isnan("DEP_DELAY"))
    q = F.percentile_approx("DEP_DELAY", [0.5, 0.9, 0.99], accuracy)
    return f.groupBy("AIRLINE_ID").agg(F.count(F.lit(1)).alias("flights"), q.alias("q")).select(
        "AIRLINE_ID", "flights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def flight_example_split(flights: DataFrame, train: float = 0.7, seed: int = 42) -> DataFrame:
    """Every flown departure once, with a reproducible ``is_train`` that keeps copies together."""
    f = drop_cancelled(conform(flights, FLIGHTS))
    return f.select(
        "YEAR", "MONTH", "DAY_OF_MONTH", "FL_DATE", "AIRLINE_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
        "CRS_DEP_TIME", "DEP_DELAY", (unit_hash(seed, *RAW_FLIGHT_COLUMNS) < F.lit(float(train))).alias("is_train"),
    )


def airport_day_delays(flights, weather, state="CA", threshold=10) -> DataFrame:
    """How unusual each day's late departures are at each airport of a state.

    ``score`` compares the day's late flights with those expected from the airport's
    whole period, in standard deviations; it is NULL where all or none were late.
    ``adverse_share`` is the fraction of the day's airport stations with adverse weather.
    """
    flown = drop_cancelled(conform(flights, FLIGHTS)).filter(F.col("ORIGIN_STATE_ABR") == state)
    days = (
        flown.withColumn("day", parse_iso_date("FL_DATE")).filter("day is not null")
        .groupBy("ORIGIN_AIRPORT_ID", "day").agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_late("DEP_DELAY", threshold)).alias("late"))
    )
    n, hits = (F.sum(c).over(Window.partitionBy("ORIGIN_AIRPORT_ID")).cast("double") for c in ("flights", "late"))
    expected = F.sqrt(F.col("flights") * hits * (n - hits))
    scored = days.withColumn("score", F.when((hits > 0) & (hits < n), (F.col("late") * n - F.col("flights") * hits) / expected))
    measured = filter_airport_stations(dated_weather(weather)).filter("_date is not null")
    measured = measured.withColumn("PRCP", F.nanvl("PRCP", F.lit(None).cast("double")))
    stations = measured.groupBy(F.col("_date").alias("day"), "STATION").agg(F.max(adverse_condition().cast("double")).alias("bad"))
    return scored.join(stations.groupBy("day").agg(F.avg("bad").alias("adverse_share")), "day", "left").select(
        "ORIGIN_AIRPORT_ID", "day", "flights", "late", "score", "adverse_share"
    )


# --- (spark, tables_dir) jobs -------------------------------------------------


def _fw(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "flights"), read_table(spark, tables_dir, "weather")


def run_load_flights(spark, tables_dir):
    return load_flights(read_table(spark, tables_dir, "flights"))


def run_load_weather(spark, tables_dir):
    return load_weather(read_table(spark, tables_dir, "weather"))


def run_flight_weather_daily(spark, tables_dir):
    return flight_weather_daily(*_fw(spark, tables_dir))


def run_delay_examples(spark, tables_dir):
    return delay_examples(*_fw(spark, tables_dir), state="CA", stations="airport", threshold=10)


def run_delay_linear(spark, tables_dir):
    return delay_linear(*_fw(spark, tables_dir)).metrics


def run_delay_logistic(spark, tables_dir):
    return delay_logistic(*_fw(spark, tables_dir)).metrics


def run_delay_tree(spark, tables_dir):
    return delay_tree(*_fw(spark, tables_dir)).metrics


def run_delay_tree_all_stations(spark, tables_dir):
    return delay_tree_all_stations(*_fw(spark, tables_dir)).metrics


def run_delay_forest(spark, tables_dir):
    return delay_forest(read_table(spark, tables_dir, "flights")).metrics


def run_delay_tree_indexed(spark, tables_dir):
    return delay_tree_indexed(*_fw(spark, tables_dir)).metrics


def run_delay_tree_regression(spark, tables_dir):
    return delay_tree_regression(read_table(spark, tables_dir, "flights")).metrics


def run_adverse_weather_days(spark, tables_dir):
    return adverse_weather_days(read_table(spark, tables_dir, "weather"))


def run_delay_rate_by_weather(spark, tables_dir):
    return delay_rate_by_weather(*_fw(spark, tables_dir))


def run_delay_label_rates(spark, tables_dir):
    return delay_label_rates(read_table(spark, tables_dir, "flights"))


def run_flight_weather_profile(spark, tables_dir):
    return flight_weather_profile(*_fw(spark, tables_dir))


def run_hit_series(spark, tables_dir):
    return hit_series(*_fw(spark, tables_dir))


def run_delay_percentiles(spark, tables_dir):
    return delay_percentiles(read_table(spark, tables_dir, "flights"))


def run_flight_example_split(spark, tables_dir):
    return flight_example_split(read_table(spark, tables_dir, "flights"))


def run_score_delay_examples(spark, tables_dir):
    """Scores the examples with the linear delay model fitted on the same tables."""
    flights, weather = _fw(spark, tables_dir)
    model = delay_linear(flights, weather).model
    return score_delay_examples(flights, weather, model.intercept, model.coefficients)


def late_rate_by_origin(flights: DataFrame, thresholds=DELAY_THRESHOLDS) -> DataFrame:
    """Flown departures and the late share per origin airport and threshold.

    Partial aggregation before the shuffle keeps the busiest airport from
    landing all its rows in one task.
    """
    f = drop_cancelled(conform(flights, FLIGHTS))
    per_origin = f.groupBy("ORIGIN_AIRPORT_ID").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.count_if(is_late("DEP_DELAY", t)).alias(f"late_{t}") for t in thresholds],
    )
    stacked = per_origin.select(
        "ORIGIN_AIRPORT_ID", "flights",
        F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"late_{t}").alias("late")) for t in thresholds])).alias("s"),
    )
    return stacked.select(
        "ORIGIN_AIRPORT_ID", F.col("s.threshold").cast("int").alias("threshold"), "flights", F.col("s.late").alias("late"),
        (F.col("s.late") / F.col("flights")).alias("share"),
    )


def run_late_rate_by_origin(spark, tables_dir):
    return late_rate_by_origin(read_table(spark, tables_dir, "flights"))


def delay_model_comparison(flights, weather, threshold=10, train=0.3, seed=42, state="CA", trees=20) -> DataFrame:
    """Logistic regression, a Gini tree (depth 3, 200 bins) and a random forest
    fitted on the same examples and one split (airport stations, 20 features),
    each scored on the same test flights: percent correct, the majority-class
    rate and the ROC area of the predicted probability.
    """
    departures, stations = example_sides(flights, weather, state, "airport", threshold, train, seed)
    learned = training_pairs(departures, stations, ROUTE_WEATHER_FEATURES)
    tested = training_pairs(departures.withColumn("is_train", ~F.col("is_train")), stations, ROUTE_WEATHER_FEATURES)
    points = {
        bins: split_points(departures.filter("is_train"), learned.left, bins) | split_points(stations, learned.right, bins)
        for bins in (200, 32)
    }
    few = math.ceil(math.sqrt(len(ROUTE_WEATHER_FEATURES)))
    with cached(learned.blocks), cached(tested.blocks):
        models = {
            "logistic": [fit_paired_linear(learned, [logistic_loss])],
            "tree": fit_paired_trees(learned, points[200], 3),
            "forest": fit_paired_trees(learned, points[32], 5, trees, few, seed),
        }
        rows = [{"model": name} | judge_chances(tested, fits) for name, fits in models.items()]
    return flights.sparkSession.createDataFrame(rows, "model string, test_rows double, accuracy double, majority_rate double, auc double")


def run_delay_model_comparison(spark, tables_dir):
    return delay_model_comparison(*_fw(spark, tables_dir))


def run_delay_linear_test_summary(spark, tables_dir):
    """Actual labels and predictions of the linear delay model over its test rows."""
    return delay_linear(*_fw(spark, tables_dir)).tables["test_summary"]


def run_airport_day_delays(spark, tables_dir):
    """Unusually late days per Californian airport, with the share of bad weather."""
    return airport_day_delays(*_fw(spark, tables_dir))
