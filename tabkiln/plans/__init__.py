"""Configuration-driven, end-to-end jobs composed from individual pipeline steps."""
