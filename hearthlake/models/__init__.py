"""Models that detect issues static rules miss: SLA breach risk and repair cost outliers."""
