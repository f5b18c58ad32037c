"""Truck event pipeline: from landed CSV files through bronze, silver and gold to the fleet dashboard."""
