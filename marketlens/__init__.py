"""marketlens: marketplace analytics as Spark DataFrame jobs.

The package turns the nine raw tables of a two-sided marketplace (orders, buyer
records, sellers, products, category translations, item lines, payments,
reviews and geolocation readings) into a clean order-level model and a set of
business analyses: category economics, delivery against review scores, RFM
segmentation, seller concentration and risk, monthly trends and cohort
retention.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans each analysis from the raw scans down.
"""

from marketlens.config import AnalysisConfig, DEFAULT_CONFIG

__all__ = ["AnalysisConfig", "DEFAULT_CONFIG"]
