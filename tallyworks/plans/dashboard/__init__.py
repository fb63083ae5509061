"""Tables and KPI cards for the sales dashboard."""
