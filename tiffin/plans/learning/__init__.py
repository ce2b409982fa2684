"""Predictive models for courier and payout planning.

Each model is a set of DataFrames with one row per restaurant, courier or user. Training uses
aggregations and scoring uses joins, so no model has to fit on a single machine.
"""
