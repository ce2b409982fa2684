"""An incremental warehouse and payout engine for a food-delivery marketplace, built on PySpark."""
