"""parcelkit: property-record analytics on Spark, from raw extract to evaluated model."""

__version__ = "0.1.0"
