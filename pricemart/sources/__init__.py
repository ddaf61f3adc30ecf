"""Raw tables, landed payloads, CSV extracts and bronze loads."""

from pricemart.sources.tables import latest_load, load_as_of, read_table

__all__ = ["latest_load", "load_as_of", "read_table"]
