"""Machine learning alternatives to the fixed rules, and tools for extending the vocabularies.

Predictive models train only on data available before a cutoff date, so later rows form a leakage-free test set.
"""

from datetime import date

DEFAULT_CUTOFF = date(2025, 1, 1)
