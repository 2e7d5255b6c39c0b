"""Analyses of revenue, customers, cohorts and baskets."""
