"""Spark-native analytics for episodic ratings catalogues.

The library turns five raw catalogue dumps (titles, episode links, ratings,
crew lists and people) into per-series statistics: watch-order facts, rolling
means, season figures, correlations, outliers and contributor rankings, guarded
by data-quality gates.  Every operator is a DataFrame-in, DataFrame-out
function built from Spark's own expressions, and every result carries the
series key, so one run covers a whole catalogue.
"""

from episodic.sources.tables import Dumps, load_dumps

__all__ = ["Dumps", "load_dumps"]
