"""Registry of the analyses and audits that depend only on a warehouse's typed tables."""

from pyspark.sql import DataFrame

from filinglake.analytics import (
    filings,
    fundamentals,
    industries,
    statements,
    tags,
    trends,
)
from filinglake.learning import anomalies, peers, sectors, tag_mapping
from filinglake.operators import audits, profiling
from filinglake.sources.warehouse import Warehouse

# Maps each report name to its function, followed by the typed tables it takes as input.
REPORTS = {
    "amendment_changes": (filings.amendment_changes, "num", "sub"),
    "check_accounting_identities": (audits.broken_identities, "num"),
    "check_figure_key": (audits.repeated_figures, "num"),
    "check_filing_gaps": (filings.filing_gaps, "num", "sub"),
    "check_presentation_coverage": (audits.presentation_coverage, "num", "pre"),
    "check_scale_jumps": (fundamentals.scale_jumps, "num", "sub"),
    "check_tag_references": (audits.undefined_tags, "num", "pre", "tag"),
    "common_size_statements": (statements.common_size_statements, "num", "pre"),
    "company_history": (filings.company_history, "sub"),
    "coregistrant_groups": (filings.corporate_families, "sub"),
    "current_filings": (filings.current_filings, "sub"),
    "custom_tag_mapping": (tag_mapping.map_custom_tags, "pre", "tag"),
    "describe_approx": (profiling.describe_amounts, "num"),
    "distinct_counts_approx": (profiling.distinct_counts, "num"),
    "facts_denormalized": (statements.denormalized_facts, "num", "pre", "sub", "tag"),
    "filing_anomaly_scores": (anomalies.anomaly_scores, "num", "pre", "sub"),
    "filing_documents": (statements.filing_documents, "num", "pre", "sub"),
    "filing_fundamentals": (fundamentals.filing_fundamentals, "num", "sub"),
    "filing_timeliness": (filings.filing_timeliness, "sub"),
    "financial_ratios": (fundamentals.financial_ratios, "num", "sub"),
    "industry_benchmarks": (industries.industry_benchmarks, "num", "sub"),
    "industry_leaders": (industries.industry_leaders, "num", "sub"),
    "industry_rollup": (industries.industry_rollup, "num", "sub"),
    "loss_streaks": (trends.loss_streaks, "num", "sub"),
    "nearest_peers": (peers.nearest_peers, "num", "sub"),
    "peer_clusters": (peers.peer_clusters, "num", "sub"),
    "quarterly_cash_flow": (trends.quarterly_cash_flow, "num", "sub"),
    "restated_figures": (trends.restated_figures, "num", "sub"),
    "revenue_growth": (trends.revenue_growth, "num", "sub"),
    "sector_imputation": (sectors.impute_sectors, "num", "sub"),
    "segment_concentration": (statements.segment_concentration, "num"),
    "statement_as_presented": (statements.statements_as_presented, "num", "pre", "sub"),
    "tag_dictionary": (tags.tag_dictionary, "tag"),
    "tag_usage": (tags.tag_usage, "pre", "sub"),
    "trailing_revenue": (trends.trailing_revenue, "num", "sub"),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from ``REPORTS`` over all quarters in the warehouse."""
    report_fn, *table_kinds = REPORTS[name]
    return report_fn(*warehouse.read_typed(*table_kinds))
