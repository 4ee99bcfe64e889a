"""Input tables, run resolution, manifests, fetching and the table store."""
