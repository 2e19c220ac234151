"""gridform: repair raw utility extracts and normalize them into fact and dimension tables on Spark."""

__version__ = "0.1.0"
