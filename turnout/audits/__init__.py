"""Data quality audits that quantify source issues which could corrupt or bias the feature table."""
