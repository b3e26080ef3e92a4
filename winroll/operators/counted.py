"""Documents of either kind from counts per window, outlet and combination.

Combination documents nest the counts. Facet documents use their marginals, since each facet's histogram
sums the combinations holding each of its values. So whatever is known of every combination, such as which
of them has late rows, serves both kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from winroll.operators.combinations import combination_lists, window_stamp
from winroll.operators.facets import WINDOW_KEYS, facet_counts, facet_documents, merged_histograms


def documents_of_counts(counts: DataFrame, kind: str = "combination", null_keys: str = "split") -> DataFrame:
    """Documents from final counts per window, outlet and combination."""
    if kind == "combination":
        return window_stamp(combination_lists(counts), ["filters"])
    marginals = facet_counts(counts, WINDOW_KEYS, weight="count")
    return facet_documents(merged_histograms(marginals, null_keys=null_keys))
