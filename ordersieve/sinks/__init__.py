"""Writers for CSV datasets, JSON reports and tables with atomic commits."""
