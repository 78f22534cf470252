"""Scenario jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import scenarios as SC
from stockpulse.plans import analytics as A
from stockpulse.session import new_work_dir, written
from stockpulse.sources.tables import StoreTables


def _baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per-product baseline figures the scenarios start from."""
    return SC.scenario_baseline(A.features(spark, root))


def _risk(spark: SparkSession, root: str) -> DataFrame:
    """Baseline figures with each product's rule-based risk level."""
    d = A.decided(spark, root)
    return d.select("product", "risk_level", F.col("current_price").alias("p"), F.col("avg7").alias("q"))


def _grid(spark: SparkSession, root: str, kinds: list[str]) -> DataFrame:
    """Valid product scenarios of the given kinds with the products they name."""
    return SC.product_grid(_baseline(spark, root), StoreTables(spark, root).what_if_scenarios, kinds)


def scenario_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Latest price, stock, seven-row mean demand and mean forecast per product."""
    return _baseline(spark, root)


def scenario_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scenario rows whose parameters break their kind's bounds, with the first failing one."""
    return SC.scenario_rejects(StoreTables(spark, root).what_if_scenarios)


def write_scenario_rejects(spark: SparkSession, root: str, out: str) -> str:
    """Write the quarantine of scenario rows that break their bounds."""
    scenario_rejects(spark, root).write.mode("overwrite").parquet(out)
    return out


def scenario_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the scenario quarantine table and return it."""
    path = write_scenario_rejects(spark, root, new_work_dir(spark, "scenario_rejects"))
    return spark.read.parquet(path)


def price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Demand, forecast and revenue effect of each price scenario on its products."""
    return SC.price_impact(_grid(spark, root, ["price"]))


def promotion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Sales lift and revenue effect of each promotion scenario on its products."""
    return SC.promotion_impact(_grid(spark, root, ["promotion"]))


def stock_target_impact(spark: SparkSession, root: str) -> DataFrame:
    """Stock-out, holding-cost and lost-sales effect of each stock target."""
    return SC.stock_target_impact(_grid(spark, root, ["stock_days", "stock_units"]))


def competitor_impact(spark: SparkSession, root: str) -> DataFrame:
    """Demand lost to each competitor price-cut scenario."""
    return SC.competitor_impact(_grid(spark, root, ["competitor"]))


def campaign_impact(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue gain and break-even days of each advertising scenario."""
    return SC.campaign_impact(_grid(spark, root, ["campaign"]))


def portfolio_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day revenue and demand change of store-wide price changes per segment."""
    return SC.portfolio_price_impact(_risk(spark, root), StoreTables(spark, root).what_if_scenarios)


def portfolio_promotion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Segment totals of revenue and demand change for store-wide promotions."""
    return SC.portfolio_promotion_impact(_risk(spark, root), StoreTables(spark, root).what_if_scenarios)


def portfolio_campaign_impact(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day revenue lift of store-wide campaigns per segment, less the spend."""
    return SC.portfolio_campaign_impact(_risk(spark, root), StoreTables(spark, root).what_if_scenarios)


def store_scenario_report(spark: SparkSession, root: str) -> DataFrame:
    """All store-wide scenarios; the per-product risk table is stored once and read by each kind."""
    risk = written(_risk(spark, root), "scenario_risk")
    return SC.store_scenario_report(risk, StoreTables(spark, root).what_if_scenarios)
