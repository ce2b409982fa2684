"""Load a new warehouse from a directory of raw feeds and return its control totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.rows import labelled_union
from tiffin.plans.model.jobs import DELIVERY_FACTS, SALES_FACTS
from tiffin.plans.warehouse.drill import load_with_injected_failure
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import checkpoint
from tiffin.storage.warehouse import Warehouse
