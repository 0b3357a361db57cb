"""Co-occurrence networks of the options that respondents select in a ranked survey."""

from tallyhouse.plans.networks.answers import (
    cooccurrence_edges,
    cooccurrence_stream,
    signed_score_answered,
    survey_ranks_long,
)
from tallyhouse.plans.networks.cohorts import (
    cohort_network_layout,
    cohort_networks,
    cohort_option_centrality,
    cohort_option_components,
)
from tallyhouse.plans.networks.exports import (
    priority_network,
    signed_score_network,
    survey_networks,
)

__all__ = [
    "cohort_network_layout",
    "cohort_networks",
    "cohort_option_centrality",
    "cohort_option_components",
    "cooccurrence_edges",
    "cooccurrence_stream",
    "priority_network",
    "signed_score_answered",
    "signed_score_network",
    "survey_networks",
    "survey_ranks_long",
]
