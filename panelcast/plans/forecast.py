"""Forecast jobs: fit the blend, forecast the horizon, validate, and report on the forecast.

Fitting is the costly step, so a fitted model is saved once per input data
under the shared folder (keyed by the input files and the settings) and later jobs on the same
data load it instead of refitting, as a scoring service would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import clip_nonnegative
from panelcast.functions.metrics import abs_pct_error, nonzero_pct_error
from panelcast.models.forecast import ForecastModel, TreeSettings, fit_forecast_model
from panelcast.models.network import NetworkRegressor
from panelcast.models.scaling import StandardScale
from panelcast.operators.ordering import holdout_cut, split_at, with_ordinal
from panelcast.operators.percentiles import exact_percentiles
from panelcast.operators.sizing import partitions_for
from panelcast.operators.stats import ENCODING_COLUMN, join_per_series
from panelcast.plans.context import Panel
from panelcast.plans.evaluation import write_forecast_csv
from panelcast.plans.features import FORECAST_INPUTS, history_matrix, time_feature_table_for
from panelcast.session import new_run_dir, publish, published, shared_dir
from panelcast.sources.tables import data_fingerprint, read_table

FORECAST_TABLES = ["sales_history", "sales_horizon", "holiday_rules"]


def _model_home(spark: SparkSession, tables_dir: str, kind: str, settings: dict) -> str:
    key = data_fingerprint(spark, tables_dir, FORECAST_TABLES, {"kind": kind, **settings})
    return f"{shared_dir(spark)}/panelcast-models/{kind}-{key}"


def _settings_dict(trees: TreeSettings, network: NetworkRegressor) -> dict:
    return {"trees": trees.__dict__, "network": {k: (list(v) if isinstance(v, tuple) else v)
                                                 for k, v in network.__dict__.items()}}


def fitted_forecast_model(spark: SparkSession, tables_dir: str, trees: TreeSettings | None = None,
                          network: NetworkRegressor | None = None) -> tuple[ForecastModel, str]:
    """The blend fitted on all clean history of ``tables_dir``: loaded if saved, else fitted and saved.

    Also saves the time-feature table and the horizon forecast beside the model, and writes the
    forecast CSV. Returns the model as loaded from its folder, and the folder.
    """
    trees, network = trees or TreeSettings(), network or NetworkRegressor()
    home = _model_home(spark, tables_dir, "forecast", _settings_dict(trees, network))
    folder = published(spark, home)
    if folder is None:
        panel = Panel.load(spark, tables_dir)
        model = fit_forecast_model(panel, trees, network)
        folder = new_run_dir(spark, "model")
        # The blend follows from both halves, and would take as much room as they do.
        forecast = model.forecast(panel.horizon).select("id", *KEYS, "date", "tree_pred", "network_pred")
        forecast.write.option("compression", "zstd").parquet(f"{folder}/forecast")
        model.save(f"{folder}/model")
        time_feature_table_for(spark, panel.origin, panel.last_date).write.parquet(f"{folder}/time_features")
        write_forecast_csv(saved_forecast(model, spark, folder), f"{folder}/forecast_csv")
        folder = publish(spark, home, folder)
    return ForecastModel.load(spark, f"{folder}/model"), folder


def saved_forecast(model: ForecastModel, spark: SparkSession, folder: str) -> DataFrame:
    """The horizon forecast saved beside ``model``, with ``num_sold``, which forecasts saved by earlier versions hold themselves."""
    saved = spark.read.parquet(f"{folder}/forecast")
    return saved if "num_sold" in saved.columns else saved.withColumn("num_sold", model.blended())


def horizon_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved horizon forecast of the fitted blend: id, keys, date, both predictions and num_sold."""
    model, folder = fitted_forecast_model(spark, tables_dir)
    return saved_forecast(model, spark, folder)


def train_and_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the blend on all history and forecast every horizon row: 0.8 trees + 0.2 network, floored at 0."""
    return horizon_forecast(spark, tables_dir).select("id", "num_sold")


def fit_tree_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree half alone (1,100 trees, rate 0.08, depth 6, seed 0): unblended, unclipped horizon predictions."""
    return horizon_forecast(spark, tables_dir).select("id", "tree_pred")


def fit_network_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network half alone (32-16-8 tanh, data-parallel): unclipped horizon predictions."""
    return horizon_forecast(spark, tables_dir).select("id", "network_pred")


def model_reload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the horizon with the saved model reloaded from disk and compare with the fitting job's forecast."""
    model, folder = fitted_forecast_model(spark, tables_dir)
    fitted = saved_forecast(model, spark, folder).select("id", F.col("num_sold").alias("fitted_num_sold"))
    reloaded_model = ForecastModel.load(spark, f"{folder}/model")
    panel = Panel.load(spark, tables_dir)
    reloaded = reloaded_model.forecast(panel.horizon).select("id", F.col("num_sold").alias("reloaded_num_sold"))
    joined = fitted.join(reloaded, "id", "full")
    return joined.withColumn("same", F.col("fitted_num_sold").eqNullSafe(F.col("reloaded_num_sold")))


def forecast_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Horizon forecast totals per country, product and year: the planning view."""
    fc = horizon_forecast(spark, tables_dir)
    return (fc.groupBy("country", "product", F.year("date").cast("int").alias("year"))
            .agg(F.count_distinct("store").alias("n_series"), F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("num_sold").isNull(), 1)).alias("n_missing"),
                 F.coalesce(F.sum("num_sold"), F.lit(0.0)).alias("total_forecast")))


def forecast_drift_by_year(spark: SparkSession, tables_dir: str, last_history_year: int | None = None) -> DataFrame:
    """Mean forecast per series and horizon year against the series' mean of known labels in the last history year.

    The last history year defaults to the year of the latest clean-history date.
    """
    fc = horizon_forecast(spark, tables_dir)
    per_year = (fc.groupBy(*KEYS, F.year("date").cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("num_sold").alias("mean_forecast")))
    hist = Panel.load(spark, tables_dir).history
    if last_history_year is None:
        last_history_year = hist.agg(F.max("date")).first()[0].year
    last = (hist.where(F.year("date") == last_history_year).groupBy(*KEYS)
            .agg(F.avg("num_sold").alias("last_year_mean")))
    out = per_year.join(last, KEYS, "left")
    return out.withColumn("ratio", F.when(F.col("last_year_mean") != 0,
                                          F.col("mean_forecast") / F.col("last_year_mean")))


def horizon_leaderboard_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the horizon forecast against the sales reported later, per leaderboard.

    ``n_actuals`` counts known sales, ``n_scored`` those that are not 0; ``mape`` is the mean of |y - p| / |y|
    over the scored rows and ``bias`` the forecast total over the actual total, minus 1.
    """
    actuals = read_table(spark, tables_dir, "horizon_actuals").select("id", "board", F.col("num_sold").alias("actual"))
    joined = actuals.where(F.col("actual").isNotNull() & ~F.isnan("actual")).join(horizon_forecast(spark, tables_dir), "id")
    error = nonzero_pct_error("actual", "num_sold")
    return joined.groupBy("board").agg(
        F.count("actual").alias("n_actuals"), F.count(error).alias("n_scored"), F.avg(error).alias("mape"),
        F.try_divide(F.sum("num_sold") - F.sum("actual"), F.sum("actual")).alias("bias"))


def similar_series_levels(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Sales level of each horizon series that has no known label of its own, taken from similar series.

    ``target_mean_enc`` is the mean of known labels of the same country and product, else of the same
    product anywhere, else of all history; ``level`` says which.
    """
    known = history.groupBy(*KEYS).agg(F.sum("num_sold").alias("_s"), F.count("num_sold").alias("_n")).where("_n > 0")
    near = known.groupBy("country", "product").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    wide = near.groupBy("product").agg((F.sum("_s") / F.sum("_n")).alias("_product"))
    everything = F.lit(near.agg(F.try_divide(F.sum("_s"), F.sum("_n"))).first()[0]).cast("double")
    new = horizon.select(*KEYS).distinct().join(known, KEYS, "left_anti")
    found = (new.join(near.select("country", "product", (F.col("_s") / F.col("_n")).alias("_pair")), ["country", "product"], "left")
             .join(wide, "product", "left"))
    return found.select(*KEYS, F.when(F.col("_pair").isNotNull(), "country_product").when(F.col("_product").isNotNull(), "product")
                        .otherwise("all").alias("level"), F.coalesce("_pair", "_product", everything).alias(ENCODING_COLUMN))


def forecast_cold_start_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast horizon series without known sales of their own at the level of similar series, with the saved model."""
    model, _ = fitted_forecast_model(spark, tables_dir)
    panel = Panel.load(spark, tables_dir)
    levels = similar_series_levels(panel.history, panel.horizon)
    rows = panel.horizon.join(levels.select(*KEYS, "level"), KEYS)
    return replace(model, encoding=levels).forecast(rows).select("id", "level", ENCODING_COLUMN, "num_sold")


def standard_scale_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and scale (population deviation, 1 where it is 0) of the 18 inputs over all history rows."""
    scale = StandardScale.fit(history_matrix(Panel.load(spark, tables_dir)), FORECAST_INPUTS)
    rows = [(name, i + 1, m, s) for i, (name, m, s) in enumerate(zip(scale.features, scale.mean, scale.scale))]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


# ---------------------------------------------------------------- hold-out validation


def fitted_holdout(spark: SparkSession, tables_dir: str, fraction: float = 0.25) -> tuple[str, int, int]:
    """A blend fitted on the training rows of the chronological split, and its validation rows.

    Encoding and scaling are fitted on training rows only. Saved once per input data. Returns the folder,
    which holds the ``model`` and the validation rows' keys, inputs and ``predictions``, then n_train and n_valid.
    """
    trees, network = TreeSettings(), NetworkRegressor()
    home = _model_home(spark, tables_dir, "holdout", {"fraction": fraction, **_settings_dict(trees, network)})
    folder = published(spark, home)
    if folder is None:
        panel = Panel.load(spark, tables_dir)
        n = panel.history.count()
        cut = holdout_cut(n, fraction)
        train, valid = split_at(panel.history, cut)
        model = fit_forecast_model(panel, trees, network, history=train)
        scored = (model.forecast(valid.withColumnRenamed("num_sold", "_label"))
                  .select("id", *KEYS, *FORECAST_INPUTS, "tree_pred", "network_pred", F.col("_label").alias("num_sold")))
        folder = new_run_dir(spark, "backtest")
        scored.write.parquet(f"{folder}/predictions")
        model.save(f"{folder}/model")
        spark.createDataFrame([(cut, n - cut)], "n_train bigint, n_valid bigint").coalesce(1).write.parquet(f"{folder}/sizes")
        folder = publish(spark, home, folder)
    sizes = spark.read.parquet(f"{folder}/sizes").first()
    return folder, sizes["n_train"], sizes["n_valid"]


def holdout_blend() -> F.Column:
    """The blend that is validated; it is not floored at 0."""
    return 0.85 * F.col("tree_pred") + 0.15 * F.col("network_pred")


def blended_mape(preds: DataFrame, network_weight: float) -> F.Column:
    """Mean error of (1 - w) trees + w network over rows with a known label (not clipped)."""
    blend = (1.0 - network_weight) * F.col("tree_pred") + network_weight * F.col("network_pred")
    return F.avg(abs_pct_error(F.col("num_sold"), blend))


def holdout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of 0.85 trees + 0.15 network on the last quarter of history rows, fitted on the rest.

    A label of 0 adds a huge term to ``mape``; ``mape_nonzero`` leaves such rows out.
    """
    folder, n_train, n_valid = fitted_holdout(spark, tables_dir)
    error, nonzero = abs_pct_error(F.col("num_sold"), holdout_blend()), nonzero_pct_error("num_sold", holdout_blend())
    return spark.read.parquet(f"{folder}/predictions").agg(
        F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_valid).cast("bigint").alias("n_valid"),
        F.count(error).alias("n_scored"), F.avg(error).alias("mape"),
        F.count(nonzero).alias("n_nonzero"), F.avg(nonzero).alias("mape_nonzero"))


MIN_KNOWN_ERRORS = 20
"""A series with fewer known hold-out errors gets no forecast range."""


def error_ranges(errors: DataFrame) -> DataFrame:
    """``lo`` and ``hi`` per series: the exact 5th and 95th percentile of ``error``, for series with enough of them."""
    ranges = exact_percentiles(errors, KEYS, "error", [0.05, 0.95], "_q").where(F.col("n_known") >= MIN_KNOWN_ERRORS)
    return ranges.select(*KEYS, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every horizon forecast with a range that should hold nine sales in ten.

    The range is as wide as the series' errors on the hold-out, which the hold-out's models had not seen.
    Series without a known training label or with few known hold-out labels get a forecast without a range.
    """
    folder, _, _ = fitted_holdout(spark, tables_dir)
    predicted = clip_nonnegative(0.8 * F.col("tree_pred") + 0.2 * F.col("network_pred"))
    known = F.col("num_sold").isNotNull() & F.col(ENCODING_COLUMN).isNotNull()
    errors = spark.read.parquet(f"{folder}/predictions").where(known).select(*KEYS, (F.col("num_sold") - predicted).alias("error"))
    ranged = join_per_series(horizon_forecast(spark, tables_dir), error_ranges(errors))
    return ranged.select("id", "num_sold", *[clip_nonnegative(F.col("num_sold") + F.col(end)).alias(name)
                                             for end, name in (("lo", "lower"), ("hi", "upper"))])


REFITS_AT_ONCE = 3
"""So many models are refitted at the same time."""


def yearly_refit_backtest(spark: SparkSession, tables_dir: str, trees: TreeSettings | None = None,
                          network: NetworkRegressor | None = None) -> DataFrame:
    """Error per horizon year of the one long forecast, and of a model refitted on all sales reported before that year.

    Rows with sales of 0 are not scored. Without sales reported before a year the saved model serves as its refit.
    """
    model, folder = fitted_forecast_model(spark, tables_dir, trees, network)
    panel = Panel.load(spark, tables_dir)
    actuals = read_table(spark, tables_dir, "horizon_actuals").where(F.col("num_sold").isNotNull() & ~F.isnan("num_sold"))
    columns = ["id", "date", *KEYS, "num_sold"]
    sales = panel.horizon.select("id", "date", *KEYS).join(actuals.select("id", "num_sold"), "id").select(*columns)
    once = saved_forecast(model, spark, folder).select("id", F.col("num_sold").alias("once"))
    n_history, _ = panel.history.count(), panel.holiday_days()
    per_year = {r["year"]: r["n"] for r in sales.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n")).collect()}

    def tested_year(year: int) -> tuple:
        n_new = sum(n for known_year, n in per_year.items() if known_year < year)
        refitted = model
        if n_new:
            history = panel.history.select(*columns).unionByName(sales.where(F.year("date") < year))
            refitted = fit_forecast_model(panel, trees, network, history=history)
        tested = sales.where((F.year("date") == year) & (F.col("num_sold") != 0)).withColumnRenamed("num_sold", "actual")
        scores = refitted.forecast(tested).join(once, "id").agg(
            F.count(F.lit(1)), F.avg(nonzero_pct_error("actual", "once")), F.avg(nonzero_pct_error("actual", "num_sold"))).first()
        return year, n_history + n_new, *scores

    # A refit alone does not fill a cluster: its trees grow in one task, and its network has few partitions.
    years = sorted(year for year, in panel.horizon.select(F.year("date")).distinct().collect())
    with ThreadPoolExecutor(REFITS_AT_ONCE) as pool:
        results = list(pool.map(tested_year, years))
    return spark.createDataFrame(results, "year int, n_train bigint, n_scored bigint, mape_once double, mape_refitted double")


def with_permuted_inputs(rows: DataFrame, inputs: list[str], seed: int = 0) -> DataFrame:
    """One copy of ``rows`` per input, named in ``feature``, in which that input has another row's value.

    Rows (with a unique ``id``) are put in a random order and each takes the value of the next one, the last
    that of the first: every value is used once. One order serves all inputs, so rows are shuffled once,
    before they are copied.
    """
    ordered = with_ordinal(rows.withColumn("_random", F.xxhash64("id", F.lit(seed))), ["_random", "id"])
    n = ordered.count()
    givers = ordered.select(F.pmod(F.col("ordinal") - 1, F.lit(n)).alias("ordinal"), F.struct(*inputs).alias("_given"))
    # Scoring the copies costs far more than reading them, so the rows keep at least as many partitions as a shuffle has.
    parts = partitions_for(ordered)
    paired = ordered.repartition(parts, "ordinal").join(givers.repartition(parts, "ordinal"), "ordinal")
    copies = paired.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in inputs])))
    swapped = {c: F.when(F.col("feature") == c, F.col(f"_given.{c}")).otherwise(F.col(c)) for c in inputs}
    return copies.withColumns(swapped).drop("ordinal", "_random", "_given")


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the hold-out error grows when one input is dealt out anew among the scored rows."""
    folder, _, _ = fitted_holdout(spark, tables_dir)
    scored = spark.read.parquet(f"{folder}/predictions").where("num_sold != 0").withColumnRenamed("num_sold", "actual")
    base = scored.agg(F.avg(nonzero_pct_error("actual", holdout_blend()))).first()[0]
    permuted = with_permuted_inputs(scored.drop(*KEYS, "tree_pred", "network_pred"), FORECAST_INPUTS)
    predicted = ForecastModel.load(spark, f"{folder}/model").predict_inputs(permuted)
    return (predicted.groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.lit(base).cast("double").alias("base_mape"),
                 F.avg(nonzero_pct_error("actual", holdout_blend())).alias("permuted_mape"))
            .withColumn("importance", F.col("permuted_mape") - F.col("base_mape")))


BLEND_WEIGHTS = [0.15, 0.20, 0.25]
"""Network shares of the blend that were tried."""


def blend_weight_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out MAPE for each network share of the blend; the best (ties: smaller share) is marked."""
    folder, _, _ = fitted_holdout(spark, tables_dir)
    preds = spark.read.parquet(f"{folder}/predictions")
    row = preds.agg(*[blended_mape(preds, w).alias(f"w{i}") for i, w in enumerate(BLEND_WEIGHTS)]).first()
    scores = [(w, row[f"w{i}"]) for i, w in enumerate(BLEND_WEIGHTS)]
    valid = [(m, w) for w, m in scores if m is not None]
    best = min(valid)[1] if valid else None
    return spark.createDataFrame([(w, m, w == best) for w, m in scores],
                                 "network_weight double, mape double, is_best boolean")
