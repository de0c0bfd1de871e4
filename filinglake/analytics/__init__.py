"""Fundamental analysis of the typed tables at the filing, company and industry level."""
