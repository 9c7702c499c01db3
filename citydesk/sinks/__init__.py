"""Writers for CSV tables, product bundles, the snapshot archive and incremental tables."""
