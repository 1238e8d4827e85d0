"""Column expressions for codes, CSV fields, geometries, projection and clipping."""
