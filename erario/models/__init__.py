"""Machine learning jobs on the ledgers: prediction, forecasting, clustering and anomaly scoring."""
