"""DataFrame plans: staging, marts, dashboard, quality, ingestion, reports, analysis and models."""
