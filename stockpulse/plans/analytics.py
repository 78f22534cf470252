"""Per-product analytics over a store folder.

Each function takes a session and the folder holding the store tables, and
returns a lazy DataFrame.  All of them share one plan shape: seed rows are
deduplicated into daily rows, joined to the product table and batch expiry,
ranked per product and aggregated once; the rules are projections on that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators import decisions as D
from stockpulse.operators import demand as DM
from stockpulse.operators import features as FT
from stockpulse.operators import history as HI
from stockpulse.operators import market as M
from stockpulse.operators import outlook as O
from stockpulse.operators import planning as P
from stockpulse.operators import reasons as RS
from stockpulse.operators import record as REC
from stockpulse.operators import reports as RP
from stockpulse.operators import scenarios as SC
from stockpulse.session import written
from stockpulse.sources.tables import StoreTables

AS_OF = dt.date(2025, 7, 1)


def history(spark: SparkSession, root: str) -> DataFrame:
    """The analysis history H of a store folder."""
    t = StoreTables(spark, root)
    return HI.analysis_view(HI.build_daily(t.store_history), t.product_master, t.stock_batches)


def features(spark: SparkSession, root: str) -> DataFrame:
    """Per-product statistics of the store's analysis history (one window, one aggregate)."""
    return FT.product_features(history(spark, root))


def decided(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per-product features with expiry tier, inventory risk and price advice as of ``as_of``."""
    return D.with_decisions(features(spark, root), as_of)


def listing(df: DataFrame) -> list[Column]:
    """The columns of the decision listing, from decided features with their market position."""
    c = F.col
    trend_band = F.when(c("demand_trend_pct") > 5, F.lit("rising")).when(c("demand_trend_pct") < -5, F.lit("falling")).otherwise(F.lit("stable"))
    made = {
        "confidence_tier": FT.confidence_tier(FT.confidence(df)), "risk_rule": c("risk_rule").cast("int"),
        "pricing_rule": c("pricing_rule").cast("int"), "trend_band": trend_band, "alert": c("expiry_risk") != "NONE",
    }
    return [made.get(name, c(name)).alias(name) for name in SUMMARY_COLUMNS]


def summary(decided_df: DataFrame, quotes: DataFrame | None) -> DataFrame:
    """The decision listing, one row per product, from decided features."""
    c = F.col
    df = decided_df
    if quotes is not None:
        df = M.with_market(df, quotes).withColumn("market_position", M.position_label(c("market"), c("price_gap")))
    else:
        df = df.withColumn("market_position", F.lit(None).cast("string"))
    return df.select(
        *listing(df),
        # extra columns used by roll-ups; dropped by the public projection
        "avg_daily_sales",
        "days_to_expiry",
        "category",
        "pattern",
    )


SUMMARY_COLUMNS = [
    "product", "current_price", "current_inventory", "days_of_stock", "demand_trend_pct", "confidence_tier",
    "expiry_risk", "risk_level", "risk_rule", "pricing_action", "pricing_rule", "suggested_price",
    "market_position", "trend_band", "alert",
]


def summary_full(spark: SparkSession, root: str) -> DataFrame:
    """The decision listing with the extra columns the store reports read."""
    t = StoreTables(spark, root)
    return summary(decided(spark, root), t.competitor_quotes)


# ------------------------------------------------------------------ queries

def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagship listing: one decision row per product."""
    return summary_full(spark, root).select(*SUMMARY_COLUMNS)


def build_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily history from the seed file: one row per product and date, the first row in file order wins."""
    return HI.build_daily(StoreTables(spark, root).store_history)


def analysis_view(spark: SparkSession, root: str) -> DataFrame:
    """The analysis history: daily rows with the product's category and earliest batch expiry."""
    return history(spark, root)


def assign_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Expiry date of every dated seed row from the first matching shelf-life rule."""
    t = StoreTables(spark, root)
    return HI.assign_expiry(t.store_history, t.shelf_life_rules)


def opening_batches(spark: SparkSession, root: str) -> DataFrame:
    """One opening stock batch per seeded product, from its last seed row."""
    t = StoreTables(spark, root)
    return HI.opening_batches(t.store_history, t.shelf_life_rules)


def product_history(spark: SparkSession, root: str,
                    names: tuple[str, ...] = ("morning dew toned milk (1l)", "KIRAN SUGAR (1KG)", "No Such Product")) -> DataFrame:
    """History rows of the named products, matching names without regard to case."""
    return HI.product_history(history(spark, root), list(names))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product names numbered in code-point order."""
    return HI.product_catalog(history(spark, root))


def stock_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Sales velocity and days of stock against the trailing seven-row mean, per product and day."""
    return HI.stock_ratios(history(spark, root))


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-row mean of sales for every product and date."""
    return HI.moving_average(history(spark, root), 7)


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Latest date, price, stock and sales, and the seven-row mean of sales, per product."""
    return FT.current_metrics(features(spark, root))


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of the last fourteen rows' sales as a percentage of their mean."""
    return FT.demand_trend(features(spark, root))


def forecast_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Forecast confidence score and tier from the spread of a product's sales."""
    return FT.forecast_confidence(features(spark, root))


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    """Whole-unit demand forecast for each of the next seven days per product."""
    return FT.forecast_demand(features(spark, root), 7)


def forecast_demand_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Whole-unit demand forecast for each of the next thirty days per product."""
    return FT.forecast_demand(features(spark, root), 30)


def forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day forecast total, daily mean and trend direction per product."""
    return FT.forecast_totals(features(spark, root))


def weekly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst weekday, weekend lift and weekly pattern per product."""
    return FT.weekly_seasonality(features(spark, root))


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the last seven prices relative to their mean, per product."""
    return FT.price_volatility(features(spark, root))


def period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of the latest 7 and 30 rows' mean sales against the block before."""
    return FT.period_trend(features(spark, root))


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """A 0-1 stock-out score from stock against the level and spread of recent sales."""
    return FT.stockout_risk(features(spark, root))


def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-row sales level, volatility, stock cover, price stability, trends and stock-out score."""
    return FT.risk_metrics(features(spark, root))


def expiry_risk(spark: SparkSession, root: str) -> DataFrame:
    """Days to each product's earliest batch expiry and its tier."""
    return D.expiry_risk(decided(spark, root))


def inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock and the risk level chosen by six ordered rules, per product."""
    return D.inventory_risk(decided(spark, root))


def recommend_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Price action, change and suggested price per product by seven ordered rules."""
    return D.recommend_pricing(decided(spark, root))


def recommend_action(spark: SparkSession, root: str) -> DataFrame:
    """Stock action, price to quote, trend word and confidence per product."""
    return D.recommend_action(decided(spark, root))


def score_risk(spark: SparkSession, root: str) -> DataFrame:
    """Additive risk and opportunity scores with category, priority, direction and stock-out status."""
    return D.score_risk(D.with_scores(decided(spark, root)))


def product_summary_scored(spark: SparkSession, root: str) -> DataFrame:
    """Decision rows with the scored risk model in place of the rule-based levels."""
    return D.product_summary_scored(D.with_scores(decided(spark, root)))


def market_position(spark: SparkSession, root: str) -> DataFrame:
    """Gap between each product's price and the mean of competitors' latest prices."""
    t = StoreTables(spark, root)
    return M.market_position(features(spark, root), t.competitor_quotes)


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """The two products most often bought in the same baskets as each product."""
    return M.related_products(StoreTables(spark, root).basket_lines, k=2, min_count=2)


def approx_basket_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct baskets per product, counted exactly."""
    return M.approx_basket_reach(StoreTables(spark, root).basket_lines)


def stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """The decision listing written once to the work folder and read back.

    Reports that read the listing several times (counts plus top-k lists)
    scan this small per-product table instead of recomputing the features.
    """
    return written(summary_full(spark, root), "product_summary")


def insights_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all, high-risk and opportunity products with the first ten names of each class."""
    return RP.insights_summary(stored_summary(spark, root))


def store_health(spark: SparkSession, root: str) -> DataFrame:
    """Store-wide counts of risk classes, price moves and weekend-peak products, with a headline."""
    return RP.store_health(summary_full(spark, root))


def products_by_risk(spark: SparkSession, root: str, level: str = "HIGH_RISK") -> DataFrame:
    """Every product of one risk class with its stock cover and trend."""
    return RP.products_by_risk(summary_full(spark, root), level)


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tiles: class counts, stock value, mean cover, expiring count, top movers."""
    return RP.dashboard_metrics(stored_summary(spark, root))


def category_risk_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Products and stock value per category and risk level."""
    return RP.category_risk_rollup(summary_full(spark, root))


def expiry_clearance_list(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock expires within three days, with the stock at risk and its value."""
    return RP.expiry_clearance_list(summary_full(spark, root))


def analyze_products(spark: SparkSession, root: str, model: str = "rules") -> DataFrame:
    """The full nested analysis record per product (rule-based risk model)."""
    t = StoreTables(spark, root)
    return REC.analyze_products(decided(spark, root), t.competitor_quotes, t.basket_lines, model=model)


def analyze_products_scored(spark: SparkSession, root: str) -> DataFrame:
    """The full nested analysis record per product with the scored risk model."""
    return analyze_products(spark, root, model="scores")


def stockout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Days until forecast demand runs through current stock, over a 30-day horizon."""
    return FT.stockout_forecast(features(spark, root), 30)


def export_analysis(spark: SparkSession, root: str, out: str, model: str = "rules", fmt: str = "json") -> str:
    """Write the nested analysis record to ``out`` as JSON lines (or Parquet), one object per product.

    JSON keeps the nested structs and arrays as objects and lists, the shape
    a web client or another service reads directly.
    """
    writer = analyze_products(spark, root, model=model).write.mode("overwrite")
    if fmt == "json":
        writer.json(out)
    elif fmt == "parquet":
        writer.parquet(out)
    else:
        raise ValueError("fmt must be 'json' or 'parquet'")
    return out


def decision_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each product has its risk level, price advice and recommended action, in sentences."""
    return RS.decision_reasons(decided(spark, root))


def decided_weekly(spark: SparkSession, root: str, dates: str) -> DataFrame:
    """Per-product features with risk level and price advice as of each of ``dates``, from what is dated before it."""
    latest = O.as_of_weeks(O.features_by_row(history(spark, root)), "date", "next_date", dates)
    batches = StoreTables(spark, root).stock_batches
    return D.with_decisions(latest.join(O.expiry_by_week(batches, dates), ["product", "as_of"], "left"), F.col("as_of"))


def product_summary_history(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 7), last: dt.date = AS_OF) -> DataFrame:
    """The decision listing as of every seventh day from ``first`` to ``last``, with the risk level of the week before.

    Each listing reads only what is dated before it; the product table counts as it stands.
    """
    t, dates = StoreTables(spark, root), O.weeks(first, last)
    market = M.market_mean(O.quotes_by_week(t.competitor_quotes, dates), "product_name", "as_of").withColumnRenamed("product_name", "product")
    listed = M.join_market(decided_weekly(spark, root, dates), market, "product", "as_of").withColumn(
        "market_position", M.position_label(F.col("market"), F.col("price_gap")))
    before = F.lag("risk_level").over(Window.partitionBy("product").orderBy("as_of"))
    return listed.select("as_of", *listing(listed), before.alias("previous_risk_level"))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the seven-day forecast would have predicted sales throughout each product's history."""
    return O.forecast_backtest(history(spark, root))


def expiry_waste_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of each stock batch that will expire unsold at the present rate of sale, and their value."""
    return O.expiry_waste(StoreTables(spark, root).stock_batches, SC.scenario_baseline(features(spark, root)), AS_OF)


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """The purchase list: what to order now, how much, and when the product would otherwise run out."""
    t, known = StoreTables(spark, root), features(spark, root)
    return P.reorder_plan(known, O.expiry_waste(t.stock_batches, SC.scenario_baseline(known), AS_OF), t.shelf_life_rules, AS_OF)


def clearance_prices(spark: SparkSession, root: str) -> DataFrame:
    """The smallest discount that sells stock before it expires, and what the discount earns or costs."""
    return P.clearance_prices(StoreTables(spark, root).stock_batches, SC.scenario_baseline(features(spark, root)), AS_OF)


def competitor_price_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Every competitor's price cut with the loss of demand to expect and how sales really changed."""
    return P.competitor_price_cuts(StoreTables(spark, root).competitor_quotes, history(spark, root))


def risk_backtest(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 7), last: dt.date = dt.date(2025, 6, 24)) -> DataFrame:
    """How often products ran out, how sales grew and how much stock was sold in the week after each risk rule fired."""
    return P.risk_backtest(decided_weekly(spark, root, O.weeks(first, last)), history(spark, root), first)


def demand_model(spark: SparkSession, root: str, last: dt.date = AS_OF, n_weeks: int = 5) -> DataFrame:
    """Learned forecasts for each day of the last ``n_weeks`` weeks, the newest starting at ``last``, beside the sales."""
    starts = [last - dt.timedelta(weeks=i) for i in reversed(range(n_weeks))]
    samples = written(DM.daily_samples(history(spark, root), starts[0] - dt.timedelta(weeks=DM.LEARNED_WEEKS), last), "demand_samples")
    return DM.demand_model(samples, starts)
