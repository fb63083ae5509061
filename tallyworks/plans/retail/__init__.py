"""Retail sales: normalize the flat order file into four tables and report on growth, profit, cohorts and customers."""
