"""Join, ordering and versioning operators that stay parallel under data skew."""
