"""Compute the payout reports from a folder of raw feeds, write them and return the stored data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from tiffin.plans.model.jobs import COURIERS
from tiffin.plans.model.loader import load_model
from tiffin.plans.model.views import DerivedModel
from tiffin.sources.feeds import Feeds
from tiffin.storage.warehouse import Warehouse
