"""Data quality reports for the archive, the daily files, the topic and the live feed."""
