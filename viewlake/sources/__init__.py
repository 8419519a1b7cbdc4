"""Sources and sinks: the given Parquet tables, JSON Lines trees and curated tables."""
