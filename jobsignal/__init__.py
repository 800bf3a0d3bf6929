"""Spark-native analytics for crawled IT job postings.

The package tags postings with the frameworks, programming languages, design
patterns and skills they mention, reads free-text dong and dollar salaries into
5-million-dong buckets, and aggregates demand by term, category, salary band,
employer and time. Every operator is a ``DataFrame -> DataFrame`` function that
composes with ``DataFrame.transform``; the modules under ``plans`` wire them to
the landing tables.
"""

from jobsignal.config import SalarySettings

__all__ = ["SalarySettings"]
