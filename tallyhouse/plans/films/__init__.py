"""Film dataset jobs: profiling, categorical encoding, correlation analysis and revenue prediction."""

from tallyhouse.plans.films.correlations import (
    budget_gross_bins,
    budget_gross_confidence_band,
    budget_gross_fit,
    company_budget_gross_fit,
    find_revenue_drivers,
    kendall_budget_gross,
    kendall_correlations_approx,
    mixed_correlation_matrix,
    mixed_correlation_pairs,
    numeric_correlation_matrix,
    spearman_correlations,
)
from tallyhouse.plans.films.preparation import (
    load_film_csv,
    movie_category_encoding,
    movie_column_profile,
    movie_prepare,
    movie_profile_approx,
    top_grossing_movies,
)
from tallyhouse.plans.films.revenue_model import (
    gross_revenue_model,
    predict_with_revenue_model,
)

__all__ = [
    "budget_gross_bins",
    "budget_gross_confidence_band",
    "budget_gross_fit",
    "company_budget_gross_fit",
    "find_revenue_drivers",
    "gross_revenue_model",
    "kendall_budget_gross",
    "kendall_correlations_approx",
    "load_film_csv",
    "mixed_correlation_matrix",
    "mixed_correlation_pairs",
    "movie_category_encoding",
    "movie_column_profile",
    "movie_prepare",
    "movie_profile_approx",
    "numeric_correlation_matrix",
    "predict_with_revenue_model",
    "spearman_correlations",
    "top_grossing_movies",
]
