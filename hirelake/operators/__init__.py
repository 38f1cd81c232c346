"""Reusable DataFrame operators."""

from hirelake.operators.pairs import posting_industry_pairs, industries_frame, with_industry_labels
from hirelake.operators.ranking import top_k, top_k_per_group
from hirelake.operators.sampling import sample_fraction, stable_sample
from hirelake.operators.paging import paginate

__all__ = [
    "posting_industry_pairs", "industries_frame", "with_industry_labels",
    "top_k", "top_k_per_group", "sample_fraction", "stable_sample", "paginate",
    
]
