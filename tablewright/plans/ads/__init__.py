"""Ad impressions: ingestion, click-through analysis and the click model."""
