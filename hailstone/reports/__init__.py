"""Demand, weather, revenue, route and customer reports computed directly from the raw tables."""
