"""Jobs that load, validate and reuse published text reports whose source sales data is no longer available."""
