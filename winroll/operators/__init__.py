"""DataFrame operators: windows, combination and facet rollups, validation and audits."""
