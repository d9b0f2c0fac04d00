"""Models fitted to the sales data: seasonality, forecasting, customer segmentation and lapse (churn) risk."""
