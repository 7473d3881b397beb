"""Data quality: check types, warehouse check definitions and source audits."""
