"""Forecasts: a growing family with a season made up for the test, and held-out months of the extracts."""

import datetime as dt

from pyspark.sql import functions as F

from stockpareto import jobs
from stockpareto.plans.forecast import demand_forecast

from helpers import ENT, dims, header, line, product, warehouse

DAY = dt.date(2024, 4, 1)


def _errors(wh, forecast, day):
    """Squared errors of the forecast and of the mean of the twelve months before, over the same rows."""
    month = F.make_date("year", "month", F.lit(1)).alias("month")
    sold = (wh.facts.where("sale_lines > 0 AND product_id IS NOT NULL").groupBy("enterprise", "product_id", month)
            .agg(F.sum("sale_qty").cast("double").alias("sold")))
    year = F.col("month").between(F.lit(day.replace(year=day.year - 1)), F.lit(day - dt.timedelta(days=1)))
    mean = sold.where(year).groupBy("enterprise", "product_id").agg((F.sum("sold") / 12).alias("mean"))
    rows = (forecast.join(sold, ["enterprise", "product_id", "month"], "left").join(mean, ["enterprise", "product_id"], "left")
            .fillna(0, ["sold", "mean"]))
    return rows.agg(F.sum((F.col("forecast_units") - F.col("sold")) ** 2), F.sum((F.col("mean") - F.col("sold")) ** 2)).first()


def test_growth_and_season_are_foreseen_and_later_sales_are_not_read(spark):
    created, lines, dates = dt.datetime(2020, 1, 1), [], {}
    for k in range(39):
        when = dt.datetime(2021 + (3 + k) // 12, (3 + k) % 12 + 1, 9)
        dates[k] = when
        for p in (1, 2, 3):
            units = round(p * 100 * 1.02 ** k * (1.5 if when.month in (4, 5, 6) else 0.8))
            lines.append(line(10 * k + p, k, p, when, units, 1, 1))
    tables = dict(dims(), producto=[product(p, created) for p in (1, 2, 3, 4)], poliza=[(ENT, k, when) for k, when in dates.items()],
                  movimiento=[header(k, 2, False, True) for k in dates], movimientodetalle=lines)
    wh = warehouse(spark, **tables)
    forecast = demand_forecast(wh, DAY)
    assert forecast.count() == 9
    ours, plain = _errors(wh, forecast, DAY)
    assert ours < plain
    known = warehouse(spark, **{**tables, "movimientodetalle": [x for x in lines if x[5].date() < DAY]})
    assert sorted(forecast.collect()) == sorted(demand_forecast(known, DAY).collect())


def test_held_out_months_are_closer_than_the_twelve_month_mean(spark, sf001):
    ours, plain = _errors(jobs.warehouse(spark, sf001), jobs.demand_forecast(spark, sf001, DAY), DAY)
    assert ours < plain
