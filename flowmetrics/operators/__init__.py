"""Pure DataFrame operators: cleaning, sales KPIs, purchase and trip metrics."""

from flowmetrics.operators import activity, cleaning, purchases, sales, timeseries, trips

__all__ = ["activity", "cleaning", "purchases", "sales", "timeseries", "trips"]
