"""What-if scenarios scored against every product they apply to.

A scenario table holds one parameter row per scenario.  Product scenarios name
one product, or every product when the name is NULL.  That is an equi-join: each
product carries the keys it answers to (its own name and the "all products"
key), so the scenario side is matched by hash, never paired blindly.  Store
scenarios name a risk segment or ``ALL`` and meet sums per risk level only.
Roll-ups sum exactly (decimal) so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.operators.features import forecast_total

PRICE_ELASTICITY = 1.2
COMPETITOR_ELASTICITY = 0.7
PORTFOLIO_DAYS = 30
PRODUCT_KINDS = ["price", "promotion", "stock_days", "stock_units", "competitor", "campaign"]
STORE_KINDS = ["store_price", "store_promotion", "store_campaign"]
SEGMENTS = ["HIGH_RISK", "MEDIUM_RISK", "OPPORTUNITY", "STABLE", "ALL"]


def _fails(cond: Column) -> Column:
    """True unless ``cond`` holds (a NULL parameter fails)."""
    return ~F.coalesce(cond, F.lit(False))


def reject_reason(s: DataFrame) -> Column:
    """The first parameter of a scenario row that breaks its kind's bounds."""
    c = F.col
    kind = c("kind")
    promo = kind.isin("promotion", "store_promotion")
    camp = kind.isin("campaign", "store_campaign")
    return (
        F.when(~kind.isin(*PRODUCT_KINDS, *STORE_KINDS), F.lit("kind"))
        .when((kind == "price") & _fails(c("new_price") > 0), F.lit("new_price"))
        .when(promo & _fails((c("discount_pct") >= 0) & (c("discount_pct") <= 50)), F.lit("discount_pct"))
        .when(promo & _fails((c("duration_days") >= 1) & (c("duration_days") <= 30)), F.lit("duration_days"))
        .when((kind == "stock_days") & _fails(c("target_days") > 0), F.lit("target_days"))
        .when((kind == "stock_units") & _fails(c("target_units") >= 0), F.lit("target_units"))
        .when((kind == "competitor") & c("competitor_drop_pct").isNull(), F.lit("competitor_drop_pct"))
        .when(camp & c("ad_spend").isNull(), F.lit("ad_spend"))
        .when(camp & c("lift_pct").isNull(), F.lit("lift_pct"))
        .when((kind == "store_price") & c("price_change_pct").isNull(), F.lit("price_change_pct"))
        .when(kind.startswith("store_") & _fails(c("segment").isin(*SEGMENTS)), F.lit("segment"))
    )


def scenario_rejects(scenarios: DataFrame) -> DataFrame:
    return scenarios.select("scenario_id", "kind", reject_reason(scenarios).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_scenarios(scenarios: DataFrame, kinds: list[str]) -> DataFrame:
    return scenarios.where(F.col("kind").isin(*kinds)).where(reject_reason(scenarios).isNull())


def scenario_baseline(features: DataFrame) -> DataFrame:
    """Latest price and stock, 7-row mean demand and mean 7-day forecast per product."""
    return features.select(
        "product",
        F.col("current_price").alias("p"),
        F.col("current_inventory").alias("stock"),
        F.col("avg7").alias("q"),
        (forecast_total(F.col("avg7"), F.col("trend")) / F.lit(7.0)).alias("f"),
    )


def product_grid(baseline: DataFrame, scenarios: DataFrame, kinds: list[str]) -> DataFrame:
    """Valid scenarios of ``kinds`` with every product they name (NULL name = all)."""
    s = valid_scenarios(scenarios, kinds).withColumn(
        "_key", F.struct(F.col("product_name").isNull().alias("all"), F.coalesce(F.col("product_name"), F.lit("")).alias("name"))
    )
    keys = F.explode(F.array(
        F.struct(F.lit(False).alias("all"), F.col("product").alias("name")),
        F.struct(F.lit(True).alias("all"), F.lit("").alias("name")),
    )).alias("_key")
    b = baseline.select("*", keys)
    return b.join(s, "_key").drop("_key")


def _r(col: Column, d: int) -> Column:
    return round_even(col, d)


def price_effects(p: Column, q: Column, p2: Column) -> tuple[Column, Column, Column, Column]:
    """Percentage change of price, demand and revenue, and the verdict, when price ``p`` becomes ``p2`` at daily sales ``q``."""
    dp = (p2 - p) / p * 100
    dq = F.lit(-PRICE_ELASTICITY) * dp
    q2 = q * (F.lit(1.0) + dq / 100)
    drev = F.when(q * p <= 0, F.lit(0.0)).otherwise((q2 * p2 - q * p) / (q * p) * 100)
    verdict = F.when(drev > 0, F.lit("INCREASE")).when(drev < -5, F.lit("DECREASE")).otherwise(F.lit("HOLD"))
    return dp, dq, drev, verdict


def price_impact(grid: DataFrame) -> DataFrame:
    c = F.col
    g = grid.where(c("p") > 0)
    p, q, f, p2 = c("p"), c("q"), c("f"), c("new_price")
    dp, dq, drev, verdict = price_effects(p, q, p2)
    q2 = q * (F.lit(1.0) + dq / 100)
    f2 = f * (F.lit(1.0) + dq / 100)
    return g.select(
        "scenario_id", "product",
        _r(dp, 1).alias("price_change_pct"),
        _r(dq, 1).alias("demand_change_pct"),
        F.greatest(F.lit(0.0), q2).cast("long").alias("new_daily_demand"),
        F.greatest(F.lit(0.0), f2).cast("long").alias("new_forecast_daily"),
        _r(drev, 1).alias("revenue_change_pct"),
        verdict.alias("verdict"),
    )


def promotion_terms(q: Column, p: Column, x: Column, d: Column) -> tuple[Column, Column, Column]:
    lift = F.lit(2.0) * x
    q2 = q * (F.lit(1.0) + lift / 100)
    impact = q2 * d * p * (F.lit(1.0) - x / 100) - q * d * p
    return lift, q2, impact


def promotion_impact(grid: DataFrame) -> DataFrame:
    c = F.col
    lift, q2, impact = promotion_terms(c("q"), c("p"), c("discount_pct"), c("duration_days").cast("double"))
    return grid.select(
        "scenario_id", "product",
        lift.alias("lift_pct"),
        q2.cast("long").alias("new_daily_sales"),
        _r(impact, 2).alias("revenue_impact"),
        (impact > 0).alias("is_profitable"),
        F.when(impact > 0, F.lit("RUN")).otherwise(F.lit("MODIFY")).alias("verdict"),
    )


def stock_target_impact(grid: DataFrame) -> DataFrame:
    c = F.col
    q, p = c("q"), c("p")
    d1 = (
        F.when(c("kind") == "stock_days", c("target_days"))
        .otherwise(F.when(q > 0, c("target_units") / q).otherwise(F.lit(999.0)))
    )
    d0 = c("stock") / F.when(q > 0, q).otherwise(F.lit(1.0))
    chg = F.when(d0 != 0, (d1 - d0) / d0 * 100)
    reduction = F.when(d0 == 0, F.lit(40.0)).when(chg > 0, F.least(F.lit(40.0), F.lit(0.8) * chg)).otherwise(F.lit(0.0))
    holding = (d1 - d0) * q * p * F.lit(0.001)
    lost = F.when((d1 < 7) & (d0 >= 7), (F.lit(7.0) - d1) * 5).otherwise(F.lit(0.0))
    verdict = (
        F.when((reduction > 20) & ((chg > 0) | (d0 == 0)), F.lit("INCREASE"))
        .when((chg < 0) & (holding > 10), F.lit("DECREASE"))
        .otherwise(F.lit("HOLD"))
    )
    return grid.select(
        "scenario_id", "product",
        _r(chg, 1).alias("stock_change_pct"),
        _r(reduction, 1).alias("stockout_reduction_pct"),
        _r(holding, 2).alias("holding_cost_change"),
        _r(lost, 1).alias("lost_sales_pct"),
        verdict.alias("verdict"),
    )


def competitor_impact(grid: DataFrame) -> DataFrame:
    c = F.col
    drop = c("competitor_drop_pct") * F.lit(COMPETITOR_ELASTICITY)
    impact = -_r(drop, 1) + F.lit(0.0)
    return grid.select(
        "scenario_id", "product",
        impact.alias("demand_impact_pct"),
        impact.alias("revenue_impact_pct"),
        (c("q") * (F.lit(1.0) - drop / 100)).alias("new_daily_demand"),
        F.when(drop > 10, F.lit("MATCH_PRICE")).otherwise(F.lit("MONITOR")).alias("verdict"),
    )


def campaign_gain(q: Column, p: Column, lift: Column) -> Column:
    return (q * (F.lit(1.0) + lift / 100) - q) * p


def campaign_impact(grid: DataFrame) -> DataFrame:
    c = F.col
    gain = campaign_gain(c("q"), c("p"), c("lift_pct"))
    be = F.when(gain <= 0, F.lit(999.0)).otherwise(c("ad_spend") / gain)
    return grid.select(
        "scenario_id", "product",
        _r(gain, 2).alias("daily_revenue_gain"),
        _r(be, 1).alias("break_even_days"),
        F.when(be < 7, F.lit("RUN_CAMPAIGN")).otherwise(F.lit("REDUCE_COST")).alias("verdict"),
    )


def _exact_sum(x: Column) -> Column:
    """Order-independent sum of doubles: each term fixed to 12 decimals, summed as decimal."""
    return F.sum(x.cast("decimal(38,12)"))


def _pct(change: Column, base: Column) -> Column:
    return F.when(base > 0, change / base * 100).otherwise(F.lit(0.0))


def _segment_totals(risk: DataFrame, scenarios: DataFrame, kind: str, parameters: list[str], aggs: list[Column]) -> DataFrame:
    """Valid scenarios of ``kind`` with the sums ``aggs`` over the products of their segment; an empty segment has none.

    ``aggs`` may use the named ``parameters``.  Products are summed once for each risk level and different set of
    parameters, however many scenarios share it, and scenarios meet these sums only.
    """
    chosen = valid_scenarios(scenarios, [kind])
    levels = F.when(F.col("segment") == "ALL", F.array(*[F.lit(x) for x in SEGMENTS if x != "ALL"])).otherwise(F.array("segment"))
    by_level = chosen.select("scenario_id", F.explode(levels).alias("risk_level"), *parameters)
    key = ["risk_level", *parameters]
    sums = risk.join(by_level.select(*key).distinct(), "risk_level").groupBy(*key).agg(F.count(F.lit(1)).alias("products_impacted"), *aggs)
    names = [c for c in sums.columns if c not in key]
    per = by_level.join(sums, key, "left").groupBy("scenario_id").agg(*[F.sum(n).alias(n) for n in names])
    return chosen.join(per, "scenario_id", "left")


def portfolio_price_impact(risk: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Store-wide price changes.  The new demand, ``q`` times a factor but at least 0, needs only four sums per risk level."""
    c = F.col
    up, down = F.greatest(c("q"), F.lit(0.0)), F.greatest(-c("q"), F.lit(0.0))
    r = _segment_totals(risk, scenarios, "store_price", [], [
        _exact_sum(c("q")).alias("demand"), _exact_sum(c("q") * c("p")).alias("revenue"),
        _exact_sum(up).alias("up"), _exact_sum(up * c("p")).alias("up_revenue"),
        _exact_sum(down).alias("down"), _exact_sum(down * c("p")).alias("down_revenue"),
    ])
    x, n = c("price_change_pct"), F.lit(float(PORTFOLIO_DAYS))
    factor = F.lit(1.0) - F.lit(PRICE_ELASTICITY) * x / 100
    new_demand = F.when(factor >= 0, factor * _zero_double("up")).otherwise(-factor * _zero_double("down"))
    new_revenue = F.when(factor >= 0, factor * _zero_double("up_revenue")).otherwise(-factor * _zero_double("down_revenue")) * (F.lit(1.0) + x / 100)
    return _portfolio_out(r.withColumns({
        "base_revenue": n * _zero_double("revenue"), "revenue_change": n * (new_revenue - _zero_double("revenue")),
        "base_demand": n * _zero_double("demand"), "demand_change": n * (new_demand - _zero_double("demand"))}))


def portfolio_promotion_impact(risk: DataFrame, scenarios: DataFrame) -> DataFrame:
    c = F.col
    d = c("duration_days").cast("double")
    lift, _, impact = promotion_terms(c("q"), c("p"), c("discount_pct"), d)
    return _portfolio_out(_segment_totals(risk, scenarios, "store_promotion", ["discount_pct", "duration_days"], [
        _exact_sum(c("q") * c("p") * d).alias("base_revenue"),
        F.sum(_r(impact, 2).cast("decimal(38,2)")).alias("revenue_change"),
        _exact_sum(c("q") * d).alias("base_demand"),
        _exact_sum(lift / 100 * c("q") * d).alias("demand_change"),
    ]))


def _zero_double(col: str) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(0.0))


def _portfolio_out(r: DataFrame) -> DataFrame:
    base, change = _zero_double("base_revenue"), _zero_double("revenue_change")
    dbase, dchange = _zero_double("base_demand"), _zero_double("demand_change")
    return r.select(
        "scenario_id", "segment",
        F.coalesce(F.col("products_impacted"), F.lit(0).cast("long")).alias("products_impacted"),
        _r(base, 2).alias("base_revenue"),
        _r(change, 2).alias("revenue_change"),
        _r(_pct(change, base), 1).alias("revenue_change_pct"),
        _r(_pct(dchange, dbase), 1).alias("demand_change_pct"),
        F.when(change > 0, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("verdict"),
    )


def portfolio_campaign_impact(risk: DataFrame, scenarios: DataFrame) -> DataFrame:
    c = F.col
    gain = campaign_gain(c("q"), c("p"), c("lift_pct"))
    r = _segment_totals(risk, scenarios, "store_campaign", ["lift_pct"], [
        _exact_sum(F.lit(float(PORTFOLIO_DAYS)) * c("q") * c("p")).alias("base_revenue"),
        F.sum(_r(gain, 2).cast("decimal(38,2)")).alias("gain_sum"),
    ])
    base = _zero_double("base_revenue")
    change = F.lit(float(PORTFOLIO_DAYS)) * _zero_double("gain_sum")
    spend = c("ad_spend")
    net = change - spend
    return r.select(
        "scenario_id", "segment",
        F.coalesce(c("products_impacted"), F.lit(0).cast("long")).alias("products_impacted"),
        _r(base, 2).alias("base_revenue"),
        _r(change, 2).alias("revenue_change"),
        _r(net, 2).alias("net_gain"),
        _r(_pct(change, base), 1).alias("revenue_change_pct"),
        _r(change / F.when(spend > 0, spend).otherwise(F.lit(1.0)) * 100, 1).alias("return_on_spend_pct"),
        _r(c("lift_pct"), 1).alias("demand_change_pct"),
        F.when(net > 0, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("verdict"),
    )


REPORT_COLUMNS = ["scenario_id", "kind", "segment", "products_impacted", "base_revenue", "revenue_change",
                  "revenue_change_pct", "demand_change_pct", "verdict"]


def store_scenario_report(risk: DataFrame, scenarios: DataFrame) -> DataFrame:
    """All store-wide scenarios in one table, one row per valid scenario."""
    parts = [
        portfolio_price_impact(risk, scenarios).withColumn("kind", F.lit("store_price")),
        portfolio_promotion_impact(risk, scenarios).withColumn("kind", F.lit("store_promotion")),
        portfolio_campaign_impact(risk, scenarios).withColumn("kind", F.lit("store_campaign")),
    ]
    out = parts[0].select(*REPORT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*REPORT_COLUMNS))
    return out
