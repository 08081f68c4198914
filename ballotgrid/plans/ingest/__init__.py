"""Ingestion jobs for raw landed data: workbooks, CSV directories, the historical archive and geometry."""
