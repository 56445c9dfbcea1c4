"""The silver data contract and quality profiles, computed as Spark aggregates."""
