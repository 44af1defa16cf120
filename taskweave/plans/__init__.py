"""Multi-step jobs that change the hierarchy: the sync pass, bulk
ingestion, purges and vocabulary migrations."""
