"""Market analytics on the star schema: OLAP reports, dashboards and chart data."""
