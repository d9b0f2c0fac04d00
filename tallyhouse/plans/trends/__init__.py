"""Analyses of sales trends by state."""
