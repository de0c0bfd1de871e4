"""Reference SQL for the results of :mod:`filinglake.queries.learning` that have an exact answer."""

from filinglake.queries.shared_sql import KEY_FIGURES

COMPANY_PROFILES = f"""
    SELECT cik, adsh, [log10(assets::DOUBLE), liabilities::DOUBLE / assets::DOUBLE,
                       revenues::DOUBLE / assets::DOUBLE,
                       net_income::DOUBLE / assets::DOUBLE] AS point
    FROM ({KEY_FIGURES})
    WHERE form = '10-K' AND cik IS NOT NULL AND assets > 0
      AND liabilities IS NOT NULL AND revenues IS NOT NULL AND net_income IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY period DESC, adsh DESC) = 1
"""

# Brute-force comparison of all pairs, which is only feasible on small test datasets.
NEAREST_PEERS = f"""
    WITH profiles AS ({COMPANY_PROFILES})
    SELECT cik, (row_number() OVER (PARTITION BY cik ORDER BY distance, peer_cik))::INTEGER
               AS peer_rank,
           peer_cik, distance
    FROM (SELECT a.cik, b.cik AS peer_cik, list_distance(a.point, b.point) AS distance
          FROM profiles a JOIN profiles b ON a.cik <> b.cik)
    QUALIFY peer_rank <= 5
"""

# The reports scored by the loss model, with their ground-truth labels.
LATER_REPORTS = f"""
    SELECT adsh, cik, net_income < 0 AS is_loss FROM ({KEY_FIGURES})
    WHERE form IN ('10-K', '10-Q') AND cik IS NOT NULL AND net_income IS NOT NULL
      AND filed >= DATE '2023-01-01'
"""

# Each company's data split for the sector model: training, holdout or unknown (unlabeled).
SECTOR_SUBSETS = """
    SELECT cik, CASE WHEN max(sic) IS NULL THEN 'unknown' WHEN cik % 5 = 0 THEN 'holdout'
                     ELSE 'training' END AS subset,
           floor(max(sic) / 1000)::INTEGER AS known_sector
    FROM base_sub WHERE cik IS NOT NULL GROUP BY cik
"""
