"""Financial-crime monitoring on Apache Spark.

The package lands raw payment, account and stock-price feeds, cleans them into
silver tables, builds gold marts (investigation queue, bank corridors, market
context), scores every payment with a distributed isolation forest plus domain
rules, assembles per-account evidence and runs data-quality checks.  Every
public function maps DataFrames to DataFrames and leaves execution to Catalyst.
"""

__version__ = "0.1.0"
