"""Machine learning on filings: peers, sectors, loss prediction, tag mapping and anomalies."""
