"""Data quality audits for sales that the report omits, double-counts, attributes to the wrong state or misprints."""
