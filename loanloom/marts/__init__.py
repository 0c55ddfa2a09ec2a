"""Build the five analyst-facing data marts and publish them as catalog views."""
