"""Writers for Parquet tables, keyed JSON documents, GeoJSON features, CSV and timestamps."""
