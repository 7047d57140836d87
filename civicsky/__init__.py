"""City service complaints joined with daily weather: ingestion, cleaning, a data mart and reports."""

__version__ = "0.1.0"
