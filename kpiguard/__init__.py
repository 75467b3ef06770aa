"""kpiguard: daily KPI monitoring on Spark.

The library computes daily KPIs from fact tables, keeps them in a history table
that can be recomputed or backfilled slice by slice, forecasts every series from
its trend and seasonality, flags values that stray too far from the forecast and
backtests those alerts over any period. It also loads scheduler execution
history and turns raw text exports into tables.

Every operator is a function from DataFrames to DataFrames; nothing collects
fact rows on the driver or loops over series there.
"""

__version__ = "0.1.0"
