"""Column expressions: parsing and validation of raw fields, CSV line
splitting, record identities and report layouts."""
