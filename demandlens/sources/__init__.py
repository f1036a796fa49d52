"""Fixed schemas, table readers and writers for the demand-test feeds."""
