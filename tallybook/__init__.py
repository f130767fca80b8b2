"""Cricket season reports and shop-ledger posting as PySpark jobs."""

__version__ = "0.1.0"
