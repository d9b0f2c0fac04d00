"""Low-cost approximate aggregations based on bounded-size sketches or sampling."""
