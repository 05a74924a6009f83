"""Report jobs: summary, annual report, Gift Aid, forecast and data quality."""
